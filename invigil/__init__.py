"""invigil: review behaviour in remotely supervised exam sittings with Spark.

Frames of webcam video arrive as tables of extracted behaviour features (or raw
face, hand and object detections). The package turns them into model features,
fits and applies a gradient-boosted fraud classifier with its preprocessing, and
rolls per-frame fraud scores up into per-exam risk reports, in batch and as a
stream. Every step is a DataFrame transformation, so Catalyst plans it and the
cluster runs it.
"""

__all__ = ["schema"]
