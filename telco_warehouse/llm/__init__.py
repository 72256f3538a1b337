"""Training-data preparation: filters, de-duplication, sharding, packing and
token files for a large corpus of text documents and web pages.

Each module holds one operator with a general interface over any DataFrame;
``queries`` applies them to the tables under a root folder.
"""
