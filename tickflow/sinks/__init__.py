"""Writers for the topic, the lake, the point store and the serving copy."""
