"""Training-data preparation: cleaning, de-duplication, mixing, packing and token output.

Each module is one operator over documents, web pages or conversations;
``queries`` applies them to whole tables. No other part of the library
imports this subpackage.
"""
