"""Motion-sensor analytics on Spark: ingest phone readings, classify activity and build dashboards."""

from gaitway.config import ACTIVITIES, Bands, WindowSpec

__all__ = ["ACTIVITIES", "Bands", "WindowSpec"]
