"""Operators that turn raw web text into training data for language models."""

import sys

from riskloom.runtime import register_module_by_value

register_module_by_value(sys.modules[__name__])
