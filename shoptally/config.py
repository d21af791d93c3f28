"""Shared parameters of the statistics jobs.

The values are the defaults of the production jobs; every operator takes them
as keyword arguments so a deployment can change them.
"""

# Local time of the shop: all local days, hours and time-of-day slots use it.
LOCAL_UTC_OFFSET = "+08:00"

# Tumbling window sizes and watermark delays of the streaming jobs.
ORDER_WINDOW = "60 seconds"
ORDER_WATERMARK = "3 seconds"
SLOT_WATERMARK = "5 seconds"
REGISTRATION_WINDOW = "30 seconds"
REGISTRATION_WATERMARK = "3 seconds"

# A single order above this total price is a high-value order (strictly above).
HIGH_VALUE_THRESHOLD = 3000.0

# Member name used for the overall (undimensioned) totals.
OVERALL_MEMBER = "default"

# Dimensions an order or a sign-up can be grouped by, mapped to their columns.
ORDER_DIMENSIONS = {
    "gender": "gender",
    "goods_type": "goods_type",
    "brand": "brand",
    "user_name": "user_name",
}
USER_DIMENSIONS = {
    "user_id": "user_id",
    "gender": "gender",
    "address": "address",
    "age": "age",
}

# Allowed codes of the order columns that totals are grouped by, comma-separated.
ORDER_CODES = {
    "status": "unpaid,paid,in delivery,complete",
    "gender": "F,M",
    "goods_type": "digital,home,sports,bags,baby,food,fashion,misc",
}

# Key-value store key names of the published running totals.
KV_ORDER_TOTAL = "orders.total"
KV_ORDER_LATEST_WINDOW = "orders.latest_window.units"
KV_ORDER_RANKING = "orders.user_ranking"
KV_ORDER_SLOT_PROFILE = "orders.slot_gender.units"
KV_USER_TOTAL = "users.total"


def offset_millis(utc_offset: str) -> int:
    """Milliseconds east of UTC for an offset written as ``+HH:MM`` or ``-HH:MM``."""
    text = utc_offset.strip()
    sign = -1 if text.startswith("-") else 1
    hours, _, minutes = text.lstrip("+-").partition(":")
    return sign * (int(hours) * 3_600_000 + int(minutes or 0) * 60_000)
