"""Batch detection: run a caller-supplied face, mesh, hand and object detector over decoded images.

The detector is built once per task (models are expensive to load) and called per image
inside ``mapInPandas``, so images stream through in Arrow batches and the work spreads
over the cluster. A failure on one image becomes an ``error`` value on its row; the rest
of the batch carries on.

Files that a detector loads reach the executors with the job (``SparkContext.addFile``) and are
found there with ``SparkFiles.get``. A detector factory returns a callable taking an RGB ``uint8`` array of shape
(height, width, 3) and returning a dict with any of ``faces``, ``mesh``,
``face_matrix``, ``hands`` and ``objects`` in the detections table's layout.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

DETECTION_SCHEMA = (
    "frame_key string, width int, height int, "
    "faces array<struct<x:double,y:double,w:double,h:double,score:double>>, "
    "mesh array<struct<x:double,y:double,z:double>>, "
    "face_matrix array<array<double>>, "
    "hands array<struct<handedness:string,landmarks:array<struct<x:double,y:double>>>>, "
    "objects array<struct<cls:int,conf:double,x1:double,y1:double,x2:double,y2:double>>, "
    "error string")

#: Detections below this confidence don't count, nor do hands beyond this number. There is room for one face mesh only.
MIN_CONFIDENCE, MAX_HANDS = 0.5, 2

DETECTION_FIELDS = ["faces", "mesh", "face_matrix", "hands", "objects"]


DetectorFactory = Callable[[], Callable[[np.ndarray], dict]]


def within_limits(found: dict, min_confidence: float = MIN_CONFIDENCE, max_hands: int = MAX_HANDS) -> dict:
    """A detector's result without faces, hands and objects that it isn't sure of, and with no more hands than allowed.

    The first hands stay. A hand may carry a ``score``; one without counts as sure.
    """
    sure = lambda items, field: [i for i in items or [] if i.get(field, 1.0) >= min_confidence]
    limited = {"faces": sure(found.get("faces"), "score"), "hands": sure(found.get("hands"), "score")[:max_hands],
               "objects": sure(found.get("objects"), "conf")}
    return found | {name: items for name, items in limited.items() if found.get(name) is not None}


def detect(images: DataFrame, detector_factory: DetectorFactory, key: str = "path",
           min_confidence: float = MIN_CONFIDENCE, max_hands: int = MAX_HANDS) -> DataFrame:
    """Detection rows for decoded images (``key``, width, height, ``bgr`` 3-channel pixels)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        detector = detector_factory()
        for pdf in batches:
            out = {"frame_key": [], "width": [], "height": [], "error": []}
            for f in DETECTION_FIELDS:
                out[f] = []
            for k, w, h, buf in zip(pdf[key], pdf["width"], pdf["height"], pdf["bgr"]):
                out["frame_key"].append(k)
                out["width"].append(w)
                out["height"].append(h)
                result, error = {}, None
                try:
                    bgr = np.frombuffer(buf, dtype=np.uint8).reshape(int(h), int(w), 3)
                    result = within_limits(detector(np.ascontiguousarray(bgr[:, :, ::-1])) or {}, min_confidence, max_hands)
                except Exception as exc:
                    error = f"{type(exc).__name__}: {exc}"
                for f in DETECTION_FIELDS:
                    out[f].append(result.get(f))
                out["error"].append(error)
            yield pd.DataFrame(out)

    ready = images.where("decoded").select(key, "width", "height", "bgr")
    return ready.mapInPandas(run, DETECTION_SCHEMA)
