"""Operators that turn raw text, pages and embeddings into training data for language models."""

from halfstar.operators.blocks import register_module_by_value

register_module_by_value(__name__)
