"""Column functions: hash keys, fingerprints and small scalar helpers."""

from vaultline.functions.hashing import composite_hash, encode_field, hash_diff, hash_key
from vaultline.functions.scalars import active_flag, batch_load_time, feed_of, money, month_bucket

__all__ = [
    "active_flag", "batch_load_time", "composite_hash", "encode_field", "feed_of",
    "hash_diff", "hash_key", "money", "month_bucket",
]
