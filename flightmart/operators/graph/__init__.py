"""Graph algorithms over edge DataFrames with ``src`` and ``dst`` columns.

All use message passing, with one join and one aggregation per step. Each node also has a self-loop
(a ``stay`` edge) that preserves its state, so a step reads the previous result only once. Several
steps can then be chained in one plan before a checkpoint truncates the lineage.
"""
