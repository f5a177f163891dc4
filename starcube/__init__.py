"""A sales warehouse and OLAP library on Spark.

Loads raw sales feeds and normalised master data into a validated star schema, and builds
cross-tab reports and rollups by location, product and time.
"""

from starcube.model import MasterData, Move, Position, Warehouse

__all__ = ["MasterData", "Move", "Position", "Warehouse"]
