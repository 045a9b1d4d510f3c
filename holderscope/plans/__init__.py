"""Stages of the ownership pipeline, implemented as DataFrame transformations."""
