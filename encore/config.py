"""Constants of the curation and mart jobs, gathered in one frozen settings object."""

from __future__ import annotations

from dataclasses import dataclass

# The seven columns of the raw interaction log, in stored order.
EVENT_COLUMNS = (
    "uid",
    "timestamp",
    "item_id",
    "is_organic",
    "played_ratio_pct",
    "track_length_seconds",
    "event_type",
)

# The four columns of the likes-only export.
LIKE_COLUMNS = ("uid", "item_id", "timestamp", "is_organic")

# The five known event types, compared byte for byte.
EVENT_TYPES = ("listen", "like", "unlike", "dislike", "undislike")

# Action types, and the two state families they form (positive action first).
ACTION_TYPES = ("like", "unlike", "dislike", "undislike")
LIKE_FAMILY = ("like", "unlike")
DISLIKE_FAMILY = ("dislike", "undislike")

# User segments and content tiers, in presentation order.
SEGMENTS = ("Cold", "Explorer", "Mixed", "Passive")
TIERS = ("Head", "Torso", "Tail")

# Completion bands of the played ratio, in presentation order.
COMPLETION_BANDS = ("0-9%", "10-49%", "50-89%", "90-100%", ">100%")


@dataclass(frozen=True)
class Settings:
    """Thresholds shared by the jobs; the defaults are the production values."""

    day_seconds: int = 86_400
    # The older mart script cut the log into 17,280-second periods (five per day).
    legacy_period_seconds: int = 17_280
    timestamp_step_seconds: int = 5
    max_track_seconds: int = 14_400
    long_content_quantile: float = 0.99
    burst_quantile: float = 0.999
    bot_bin_min_events: int = 101
    offline_sync_min_events: int = 21
    offline_sync_max_events: int = 100
    completed_ratio_pct: int = 90
    short_ratio_pct: int = 10
    cold_max_likes: int = 4
    dominant_share: float = 0.7
    head_items_per: int = 100
    torso_items_per: int = 5
    moving_average_rows: int = 30
    week_periods: int = 7
    top_k: int = 10
    mart_size_limit_bytes: int = 10 * 1024 * 1024


DEFAULT = Settings()
