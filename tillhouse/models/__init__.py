"""Sales models: identity resolution, basket analysis, segmentation, cancellation risk, demand and recommendations."""
