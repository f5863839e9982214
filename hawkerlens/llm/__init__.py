"""Preparing text corpora for language-model training: extraction, filters,
near-duplicate detection, mixing, sharding and packing."""

from hawkerlens.operators.python_stage import ship_package

ship_package()
