"""adpulse: Spark-native analytics for advertising event data.

The library turns impression, click, bid and ad-request logs into labelled
click-through samples and training exports, builds keyword audiences and
per-device interest profiles, flags fraudulent apps by request timing and
audience overlap, and provides feature encoding, supervised binning and model
evaluation. Every operator is a function from DataFrames to a DataFrame, so
Catalyst plans and optimises the whole job.
"""

__version__ = "0.1.0"
