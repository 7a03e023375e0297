"""Wi-Fi presence and dwell-time analytics on Apache Spark.

Sensors in each zone of a park capture probe requests from phones. The pipeline decodes radio frames into
probes, converts probes to sightings, sessionizes sightings into visits, and builds reports from the visits.
"""

from tarry.rules import PresenceRules

__all__ = ["PresenceRules"]
