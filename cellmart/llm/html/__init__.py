"""Main content extraction for web pages.

``blocks`` parses a page into text blocks. ``extraction`` trains a decision tree on labelled blocks
and keeps the blocks it classifies as content.
"""
