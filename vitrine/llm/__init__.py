"""Operators that turn raw web pages and documents into training data for language models."""

from vitrine.session import register_module_by_value

register_module_by_value(__name__)
