"""creatorlens: creator analytics for marketing campaigns, as Spark DataFrame jobs.

Channel and video snapshots are reduced to per-creator features, labelled by
weak-supervision rules, scored by boosted-tree ensembles, explained with tree
Shapley values and filtered, ranked and compared for brand campaigns.

Operators live in ``creatorlens.operators`` and take and return DataFrames.
``creatorlens.plans`` wires table folders to operators as runnable jobs.
"""

__version__ = "0.1.0"
