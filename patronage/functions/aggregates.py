"""Aggregates with fixed-size buffers, so that partial aggregation reduces hot keys before the shuffle.

Feature aggregations use hundreds of these, so they take and return SQL strings: a string reaches the JVM in one call,
whereas a ``Column`` needs several calls per operator.
"""


def total(value: str) -> str:
    """Return the sum, or 0 if there are no non-null values."""
    return f"coalesce(sum({value}), 0)"


def mean(value: str) -> str:
    """Return the mean, sharing aggregation buffers with any sum or count of the same value."""
    return f"try_divide(sum({value}), count({value}))"


def mean_per_row(value: str) -> str:
    """Return the mean of a value that is never null. All such means share one row count."""
    return f"try_divide(sum({value}), count(*))"


def sample_skewness(value: str) -> str:
    """Return the bias-corrected skewness: null for fewer than three values, 0 if they are all equal."""
    n = f"double(count({value}))"
    corrected = f"skewness({value}) * sqrt({n} * ({n} - 1)) / ({n} - 2)"
    return f"CASE WHEN {n} < 3 THEN NULL WHEN min({value}) = max({value}) THEN 0d ELSE {corrected} END"


def day_span(moment: str) -> str:
    """Return the number of days between the earliest and latest calendar dates."""
    return f"datediff(date(max({moment})), date(min({moment})))"


def _code_bitmask(code: str) -> str:
    """Aggregate integer codes in 0-62 into a bitmask with one bit per distinct code."""
    return f"bit_or(shiftleft(1L, {code}))"


def count_small_codes(code: str) -> str:
    """Return the exact distinct count of integer codes in 0-62."""
    return f"coalesce(bit_count({_code_bitmask(code)}), 0L)"


def lowest_small_code(code: str) -> str:
    """Return the minimum of integer codes in 0-62, sharing an aggregation buffer with ``count_small_codes``."""
    mask = _code_bitmask(code)
    return f"bit_count(({mask} & -{mask}) - 1)"


def highest_small_code(code: str) -> str:
    """Return the maximum of integer codes in 0-62, sharing an aggregation buffer with ``count_small_codes``."""
    return f"(length(bin({_code_bitmask(code)})) - 1)"


def count_distinct_in_range(code: str, code_range: range) -> str:
    """Return the exact distinct count of the integer codes within ``code_range``, using one bit per code."""
    bitmasks = (
        f"bit_or(if({code} >= {start} AND {code} < {min(start + 64, code_range.stop)}, shiftleft(1L, int({code} & 63)), 0L))"
        for start in range(code_range.start, code_range.stop, 64)
    )
    return f"bigint({' + '.join(f'bit_count({mask})' for mask in bitmasks)})"


def weighted_mean(value: str, weight: str) -> str:
    """Return the weighted mean. The weight must be null or zero wherever the value is null."""
    return f"try_divide(sum({weight} * {value}), sum({weight}))"


def weighted_squared_deviations(value: str, weight: str) -> str:
    """Return the sum of ``weight * (value - weighted mean)^2``, computed in one pass.

    That sum equals ``S(w*x, x) - mean * S(w, x)``, where S is the unweighted sum of centred products.
    Spark centres S incrementally, which avoids the catastrophic cancellation of a raw sum of squares on close values.
    """
    mean_expr = weighted_mean(value, weight)
    return f"greatest(regr_sxy({weight} * {value}, {value}) - {mean_expr} * regr_sxy({weight}, {value}), 0d)"
