"""Operators that prepare a text corpus for language-model training. Nothing else in millbook depends on them."""
