"""Small Kafka-shaped topic tables built in tests (all content is made up)."""

from __future__ import annotations

import json
from datetime import datetime, timezone

BASE = 1700000000000
STUDY = "s1"
USER = "u1"


def ts(ms: int) -> datetime:
    return datetime.fromtimestamp(ms / 1000.0, tz=timezone.utc)
