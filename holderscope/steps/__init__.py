"""Intermediate results of each pipeline step.

Use these to debug an unexpected panel value by inspecting the effect of one filter, join or
formula on the full dataset. They call the same functions as the pipeline itself.
"""
