"""Training-data operators over text and embedding tables.

Each module holds one operator with a general interface; ``queries`` applies
them to a folder of tables. Nothing outside this subpackage imports it.
"""
