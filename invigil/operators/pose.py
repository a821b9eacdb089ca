"""3-D head pose from six face landmarks, fitted per frame inside Arrow batches.

A pinhole camera with focal length W (the frame width) and centre (W/2, H/2) views a
six-point head model. For each frame the rotation R and translation t that minimise the
squared reprojection error (with every point in front of the camera) are found by
damped Gauss-Newton (Levenberg-Marquardt), vectorised with NumPy over the whole batch
and started from a weak-perspective fit plus two fixed orientations. Only this fit runs
in Python; Euler angles, labels and projections are built-in column arithmetic on R, t.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Head model (landmark index -> model point): nose tip, chin, eye corners, mouth corners.
MODEL_LANDMARKS = [1, 152, 33, 263, 61, 291]
MODEL_POINTS = np.array([
    (0.0, 0.0, 0.0),
    (0.0, -63.6, -12.5),
    (-43.3, 32.7, -26.0),
    (43.3, 32.7, -26.0),
    (-28.9, -28.9, -24.1),
    (28.9, -28.9, -24.1),
])
GAZE_RAY = (0.0, 0.0, 1000.0)
AXES = {"x_axis": (50.0, 0.0, 0.0), "y_axis": (0.0, 50.0, 0.0), "z_axis": (0.0, 0.0, 50.0)}
POSE_THRESHOLD_DEG = 20.0

FIT_FIELDS = ["r00", "r01", "r02", "r10", "r11", "r12", "r20", "r21", "r22", "tx", "ty", "tz"]
FIT_SCHEMA = T.StructType([T.StructField("success", T.BooleanType())]
                          + [T.StructField(n, T.DoubleType()) for n in FIT_FIELDS])


def rotation_matrices(rv: np.ndarray) -> np.ndarray:
    """Rotation vectors (N, 3) to matrices (N, 3, 3) by Rodrigues' formula."""
    theta = np.linalg.norm(rv, axis=1)
    safe = np.where(theta > 1e-12, theta, 1.0)
    k = rv / safe[:, None]
    kx, ky, kz = k[:, 0], k[:, 1], k[:, 2]
    zero = np.zeros_like(kx)
    K = np.stack([np.stack([zero, -kz, ky], 1), np.stack([kz, zero, -kx], 1),
                  np.stack([-ky, kx, zero], 1)], 1)
    s = np.sin(theta)[:, None, None]
    c = np.cos(theta)[:, None, None]
    eye = np.broadcast_to(np.eye(3), K.shape)
    R = eye + s * K + (1 - c) * (K @ K)
    small = theta <= 1e-12
    if small.any():
        R[small] = np.eye(3) + np.stack([np.stack([zero, -rv[:, 2], rv[:, 1]], 1),
                                         np.stack([rv[:, 2], zero, -rv[:, 0]], 1),
                                         np.stack([-rv[:, 1], rv[:, 0], zero], 1)], 1)[small]
    return R


def _project(R, t, model, uv, W, H) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Turned model points, camera points and reprojection errors (all x, then all y) of each row."""
    turned = np.einsum("nij,kj->nki", R, model)
    cam = turned + t[:, None, :]
    with np.errstate(divide="ignore", invalid="ignore"):
        at = W[:, None, None] * cam[..., :2] / cam[..., 2:] + np.stack([W, H], 1)[:, None, :] / 2
    return turned, cam, (at - uv).transpose(0, 2, 1).reshape(len(R), -1)


def _derivatives(turned, cam, W) -> np.ndarray:
    """Derivatives of the errors by a small further rotation (3) and translation (3): shape (N, 12, 6).

    Turning by w moves a turned point p by w x p; a move of (a, b, c) shifts the image of
    (x, y, z) by W (a - c x / z) / z and W (b - c y / z) / z.
    """
    p = turned
    zero = np.zeros_like(p[..., 0])
    moves = np.stack([np.stack([zero, p[..., 2], -p[..., 1]], -1), np.stack([-p[..., 2], zero, p[..., 0]], -1),
                      np.stack([p[..., 1], -p[..., 0], zero], -1)], -2)  # (N, points, 3 coordinates, 3 turns)
    moves = np.concatenate([moves, np.broadcast_to(np.eye(3), moves.shape)], -1)
    z = cam[..., 2, None, None]
    shifts = W[:, None, None, None] * (moves[..., :2, :] - moves[..., 2:, :] * cam[..., :2, None] / z) / z
    return shifts.transpose(0, 2, 1, 3).reshape(len(p), -1, 6)


def _weak_perspective_start(uv, W, H, model):
    """Initial pose from an affine camera fit (scaled orthographic projection)."""
    n = uv.shape[0]
    centred = uv - np.stack([W / 2, H / 2], 1)[:, None, :]
    A = np.concatenate([model, np.ones((model.shape[0], 1))], 1)
    pinv = np.linalg.pinv(A)
    sol = np.einsum("ij,njk->nik", pinv, centred)
    m1, m2, b = sol[:, :3, 0], sol[:, :3, 1], sol[:, 3, :]
    s1, s2 = np.linalg.norm(m1, axis=1), np.linalg.norm(m2, axis=1)
    scale = np.where((s1 + s2) > 0, (s1 + s2) / 2, 1.0)
    r1 = m1 / np.where(s1 > 0, s1, 1.0)[:, None]
    r2 = m2 - (np.sum(m2 * r1, 1))[:, None] * r1
    r2 = r2 / np.where(np.linalg.norm(r2, axis=1) > 0, np.linalg.norm(r2, axis=1), 1.0)[:, None]
    r3 = np.cross(r1, r2)
    R = np.stack([r1, r2, r3], 1)
    tz = W / scale
    t = np.stack([b[:, 0] * tz / W, b[:, 1] * tz / W, tz], 1)
    return R, t


def _levenberg_marquardt(R, t, model, uv, W, H, iterations=60) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Improve the poses until they stand still; rows that do leave the batch, so none waits for the slowest."""
    def cost_of(cam, r):
        ok = np.all(cam[..., 2] > 0, 1) & np.all(np.isfinite(r), 1)
        return np.where(ok, np.sum(r * r, 1, where=ok[:, None]), np.inf)

    R, t, damping = R.copy(), t.copy(), np.full(len(R), 1e-3)
    turned, cam, r = _project(R, t, model, uv, W, H)
    cost = cost_of(cam, r)
    rows = np.arange(len(R))
    for _ in range(iterations):
        J = np.nan_to_num(_derivatives(turned[rows], cam[rows], W[rows]), posinf=0.0, neginf=0.0)
        JtJ = J.transpose(0, 2, 1) @ J
        g = J.transpose(0, 2, 1) @ np.nan_to_num(r[rows], posinf=0.0, neginf=0.0)[..., None]
        diagonal = np.diagonal(JtJ, axis1=1, axis2=2)
        damped = JtJ + np.eye(6) * (damping[rows, None] * (diagonal + 1e-9) + 1e-12)[:, None, :]
        step = -np.linalg.solve(damped, g)[..., 0]
        R2, t2 = rotation_matrices(step[:, :3]) @ R[rows], t[rows] + step[:, 3:]
        turned2, cam2, r2 = _project(R2, t2, model, uv[rows], W[rows], H[rows])
        cost2 = cost_of(cam2, r2)
        with np.errstate(invalid="ignore"):
            still = np.abs(cost[rows] - cost2) <= 1e-15 * np.maximum(1.0, cost[rows])
        better = cost2 < cost[rows]
        moved = rows[better]
        R[moved], t[moved], turned[moved], cam[moved], r[moved], cost[moved] = (x[better] for x in (R2, t2, turned2, cam2, r2, cost2))
        damping[rows] = np.clip(np.where(better, damping[rows] / 10, damping[rows] * 10), 1e-12, 1e12)
        rows = rows[~(still | (cost[rows] < 1e-20))]
        if not len(rows):
            break
    return R, t, cost


def fit_poses(uv: np.ndarray, W: np.ndarray, H: np.ndarray, model: np.ndarray = MODEL_POINTS):
    """Best (R, t) per row for image points uv (N, 6, 2); returns success, R (N,3,3), t (N,3).

    Rows without points or frame size have no pose and cost no fit.
    """
    n = uv.shape[0]
    valid = np.all(np.isfinite(uv.reshape(n, -1)), 1) & np.isfinite(W) & np.isfinite(H) & (W > 0)
    best_R, best_t, best_cost = np.broadcast_to(np.eye(3), (n, 3, 3)).copy(), np.zeros((n, 3)), np.full(n, np.inf)
    rows = np.flatnonzero(valid)
    if len(rows):
        uv, W, H = uv[rows], W[rows], H[rows]
        R, t = _weak_perspective_start(uv, W, H, model)
        ahead = np.stack([np.zeros(len(rows)), np.zeros(len(rows)), np.where(np.isfinite(t[:, 2]) & (t[:, 2] > 0), t[:, 2], 1000.0)], 1)
        starts = [(np.nan_to_num(R), np.nan_to_num(t, posinf=1000.0, neginf=-1000.0))]
        starts += [(np.broadcast_to(np.diag(signs), R.shape), ahead) for signs in ((1.0, 1.0, 1.0), (1.0, -1.0, -1.0))]
        for start in starts:
            R, t, cost = _levenberg_marquardt(*start, model, uv, W, H)
            take = cost < best_cost[rows]
            best_R[rows[take]], best_t[rows[take]], best_cost[rows[take]] = R[take], t[take], cost[take]
    return np.isfinite(best_cost), best_R, best_t


def _fit_frame(*cols: pd.Series) -> pd.DataFrame:
    arr = np.column_stack([c.to_numpy(dtype=float, na_value=np.nan) for c in cols])
    uv = arr[:, :12].reshape(-1, 6, 2)
    W, H = arr[:, 12], arr[:, 13]
    n = arr.shape[0]
    if n == 0:
        return pd.DataFrame({k: pd.Series(dtype="float64") for k in
                             ["r00", "r01", "r02", "r10", "r11", "r12", "r20", "r21", "r22", "tx", "ty", "tz"]}
                            ).assign(success=pd.Series(dtype=bool))
    success, R, t = fit_poses(uv, W, H)
    out = {"success": success}
    for i in range(3):
        for j in range(3):
            out[f"r{i}{j}"] = np.where(success, R[:, i, j], np.nan)
    for k, name in enumerate(["tx", "ty", "tz"]):
        out[name] = np.where(success, t[:, k], np.nan)
    df = pd.DataFrame(out)
    return df[["success", "r00", "r01", "r02", "r10", "r11", "r12", "r20", "r21", "r22", "tx", "ty", "tz"]]


fit_head_pose_udf = pandas_udf(_fit_frame, FIT_SCHEMA)


def pose_fit(nose_landmark: int = 1) -> Column:
    """Struct column of the fitted pose for the current frame_detections row."""
    indices = [nose_landmark] + MODEL_LANDMARKS[1:]
    args = []
    for i in indices:
        p = F.get(F.col("mesh"), i)
        args += [(p["x"] * F.col("width")).cast("double"), (p["y"] * F.col("height")).cast("double")]
    args += [F.col("width").cast("double"), F.col("height").cast("double")]
    return fit_head_pose_udf(*args)


def _nan_null(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def euler_degrees(fit: Column) -> dict[str, Column]:
    """Pitch, yaw, roll in degrees from R, with the gimbal-lock branch, and the direction label."""
    r = {k: _nan_null(fit[k]) for k in ["r00", "r10", "r11", "r12", "r20", "r21", "r22"]}
    sy = F.hypot(r["r00"], r["r10"])
    regular = sy >= F.lit(1e-6)
    yaw = F.degrees(F.atan2(-r["r20"], sy))
    pitch = F.degrees(F.when(regular, F.atan2(r["r21"], r["r22"])).otherwise(F.atan2(-r["r12"], r["r11"])))
    roll = F.degrees(F.when(regular, F.atan2(r["r10"], r["r00"])).otherwise(F.lit(0.0)))
    label = (F.when(F.abs(yaw) > POSE_THRESHOLD_DEG, F.when(yaw > 0, F.lit("right")).otherwise(F.lit("left")))
             .when(F.abs(pitch) > POSE_THRESHOLD_DEG, F.when(pitch > 0, F.lit("down")).otherwise(F.lit("up")))
             .otherwise(F.lit("forward")))
    return {"head_pitch": pitch, "head_yaw": yaw, "head_roll": roll, "head_pose": label}


def project_point(fit: Column, point: tuple[float, float, float]) -> tuple[Column, Column]:
    """Pixel projection of a model point under the fitted pose; null when its depth is 0."""
    X, Y, Z = (F.lit(float(v)) for v in point)
    cx = fit["r00"] * X + fit["r01"] * Y + fit["r02"] * Z + fit["tx"]
    cy = fit["r10"] * X + fit["r11"] * Y + fit["r12"] * Z + fit["ty"]
    cz = fit["r20"] * X + fit["r21"] * Y + fit["r22"] * Z + fit["tz"]
    W = F.col("width").cast("double")
    H = F.col("height").cast("double")
    x = F.try_divide(W * cx, cz) + W / F.lit(2.0)
    y = F.try_divide(W * cy, cz) + H / F.lit(2.0)
    nz = cz != 0
    return F.when(nz, _nan_null(x)), F.when(nz, _nan_null(y))
