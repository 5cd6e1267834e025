"""Column-level helpers shared by the operators: rounding, parameter lookup,
statistics and the assignment hash.  All of them build JVM-side expressions
except the fingerprint, which is an Arrow-batched pandas UDF."""

from funnelkit.functions.columns import (
    round_half_away,
    safe_divide,
    capped,
    money_sum,
    ts_micros,
    utc_date,
    utc_hour,
    shard_date,
)
from funnelkit.functions.stats import (
    normal_two_sided_p,
    pooled_z,
)
from funnelkit.functions.farmhash import farm_fingerprint, fingerprint64_text, fingerprints64

__all__ = [
    "round_half_away",
    "safe_divide",
    "capped",
    "money_sum",
    "ts_micros",
    "utc_date",
    "utc_hour",
    "shard_date",
    "normal_two_sided_p",
    "pooled_z",
    "farm_fingerprint",
    "fingerprint64_text",
    "fingerprints64",
]
