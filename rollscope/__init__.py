"""rollscope: PySpark analyses of a paper-roll support and supply operation.

Support chats are matched to same-day supply orders, shipments and stock
readings; sellers are placed in tiers from a dated segmentation snapshot; and
payment volume is compared month to month. Every analysis is a lazy DataFrame
plan built from built-in Spark expressions, so the same code runs on a laptop
or on a cluster.
"""

from rollscope.config import DEFAULTS, Params
from rollscope.sources.tables import Tables

__all__ = ["DEFAULTS", "Params", "Tables"]
