"""Training-data operators: quality rules, filters, deduplication, tokens.

Each module holds one operator with its own general interface; ``queries``
applies them to the landed tables.  Nothing else in the library imports this
package.
"""
