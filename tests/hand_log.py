"""The hand-sized impression log: eleven rows whose counts and histories are worked out by hand."""

from __future__ import annotations

import glob
import os

from ctrflow.schema import IMPRESSION_SCHEMA

# (id, split, click, hour, site_id, app_id, banner_pos, device_id, device_ip, device_model)
HAND_ROWS = [
    ("r1", "train", 1, "14103122", "85f751fd", "a1", "0", "d1", "ip1", "m1"),
    ("r2", "train", 0, "14103122", "85f751fd", "a1", "1", "d1", "ip1", "m1"),
    ("r3", "train", 0, "14103122", "85f751fd", "a1", "1", "d1", "ip1", "m1"),
    ("r4", "train", 1, "14103122", "85f751fd", "a2", "10", "d1", "ip1", "m1"),
    ("r5", "train", 1, "14103122", "s1", "anone", "21", "d1", "ip1", "m1"),
    ("r6", "train", 0, "14103123", "85f751fd", "a2", "0", "d1", "ip2", "m1"),
    ("r7", "train", 1, "14103123", "s1", "anone", "0", "a99f214a", "ip2", "m2"),
    ("r8", "valid", 1, "14110100", "85f751fd", "a2", "0", "d1", "ip1", "m1"),
    ("r9", "valid", 0, "14110101", "85f751fd", "a2", "0", "d1", "ip1", "m1"),
    ("r10", "valid", 0, "14110101", "s2", "anone", "1", "a99f214a", "ip2", "m2"),
    ("r11", "valid", 0, "14110101", "s2", "anone", "0", "a99f214a", "ip3", "m2"),
]

# Expected per row: device_id, device_ip, user, user-hour and signature counts,
# identified history and unknown-device history.
EXPECTED = {
    "r1": (8, 7, 8, 5, 1, "", ""), "r2": (8, 7, 8, 5, 2, "", ""), "r3": (8, 7, 8, 5, 2, "", ""),
    "r4": (8, 7, 8, 5, 1, "", ""), "r5": (8, 7, 8, 5, 1, "", ""), "r6": (8, 3, 8, 1, 1, "0011", ""),
    "r7": (3, 3, 2, 1, 1, "", ""), "r8": (8, 7, 8, 1, 1, "00110", ""), "r9": (8, 7, 8, 1, 1, "00110", ""),
    "r10": (3, 3, 2, 1, 1, "", "1"), "r11": (3, 1, 1, 1, 1, "", ""),
}

CONSTANT = {"C1": "1005", "site_domain": "sd", "site_category": "sc", "app_domain": "ad", "app_category": "ac",
            "device_type": "1", "device_conn_type": "0", "C14": "100", "C15": "320", "C16": "50", "C17": "17",
            "C18": "0", "C19": "35", "C20": "-1", "C21": "79"}


def hand_log(spark):
    rows = []
    for seq, (rid, split, click, hour, site, app, banner, dev, ip, model) in enumerate(HAND_ROWS, start=1):
        v = dict(CONSTANT, id=rid, click=click, hour=hour, banner_pos=banner, site_id=site, app_id=app,
                 device_id=dev, device_ip=ip, device_model=model, split=split, seq=seq)
        rows.append(tuple(v[f.name] for f in IMPRESSION_SCHEMA.fields))
    return spark.createDataFrame(rows, IMPRESSION_SCHEMA)


def latest_output(spark, job: str) -> str:
    """The folder that the latest run of a job wrote."""
    return max(glob.glob(f"{spark.conf.get('spark.checkpoint.dir')}/ctrflow/{job}-*"), key=os.path.getctime)
