"""Column expressions shared by the operators. All are JVM-side built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# The literal genre text a movie carries when it has no genre.
NO_GENRES = "(no genres listed)"

# A release year is "(" + exactly four ASCII digits + ")" anywhere in the title.
RELEASE_YEAR_PATTERN = r"\(([0-9]{4})\)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_counted(rating: str | Column = "rating") -> Column:
    """A rating that takes part in means and counts: neither null nor NaN."""
    r = _col(rating)
    return r.isNotNull() & ~F.isnan(r)


def counted_value(rating: str | Column = "rating") -> Column:
    """The rating as a double when it is counted, else null (so aggregates skip it)."""
    r = _col(rating)
    return F.when(is_counted(r), r.cast("double"))


def valid_rating(rating: str | Column = "rating", lo: float = 0.5, hi: float = 5.0) -> Column:
    """Inclusive range test; NaN and null fail. Half steps are not enforced."""
    r = _col(rating)
    return r.isNotNull() & ~F.isnan(r) & (r >= F.lit(lo)) & (r <= F.lit(hi))


def epoch_day(ts: str | Column = "timestamp") -> Column:
    """Days since 1970-01-01, floored, so -1 second is day -1; null when it does not fit an INT."""
    return F.floor(_col(ts) / F.lit(SECONDS_PER_DAY)).try_cast("int")


def day_to_date(day: str | Column = "day") -> Column:
    """UTC calendar date of a day number."""
    return F.date_from_unix_date(_col(day))


# Largest magnitude of Unix seconds a timestamp (microseconds in a long) can hold.
MAX_TIMESTAMP_SECONDS = 9_223_372_036_854


def event_time(ts: str | Column = "timestamp") -> Column:
    """Unix seconds as a UTC instant; null for seconds no timestamp can hold (instead of an overflow error)."""
    t = _col(ts)
    return F.when(t.between(-MAX_TIMESTAMP_SECONDS, MAX_TIMESTAMP_SECONDS), F.timestamp_seconds(t))


def release_year(title: str | Column = "title") -> Column:
    """Year from the first ``(dddd)`` in the title, else null."""
    return F.regexp_extract(_col(title), RELEASE_YEAR_PATTERN, 1).try_cast("int")


def is_real_genre(genre: str | Column) -> Column:
    """A genre piece that names a genre: not empty and not the no-genre marker."""
    g = _col(genre)
    return (g != F.lit("")) & (g != F.lit(NO_GENRES))


def genre_list(genres: str | Column = "genres") -> Column:
    """Distinct genres of the pipe-separated text, without empty pieces and the no-genre marker."""
    pieces = F.split(_col(genres), r"\|")
    return F.array_distinct(F.filter(pieces, is_real_genre))


def in_year_range(year: str | Column = "year", lo: int = 1920, hi: int = 2015) -> Column:
    """Release year present and within ``[lo, hi]``."""
    return _col(year).between(lo, hi)


def is_bomb_rating(rating: str | Column = "rating", value: float = 1.0) -> Column:
    """Exactly ``value`` stars (as a float); a 0.5 rating is not a one-star rating."""
    return _col(rating) == F.lit(value).cast("float")


def at_least(count: str | Column, n: int) -> Column:
    """Threshold applied after aggregation."""
    return _col(count) >= F.lit(n)


def is_rating_drop(min_count: int = 30, min_movie_avg: float = 3.3, min_deviation: float = 0.8) -> Column:
    """Busy day, well-rated movie, day mean far below the movie mean; inclusive, on doubles."""
    return (
        at_least("cnt", min_count)
        & (F.col("movie_avg") >= F.lit(float(min_movie_avg)))
        & (F.col("deviation") >= F.lit(float(min_deviation)))
    )


def decade(year: str | Column = "year") -> Column:
    """Year floored to a multiple of ten."""
    return (F.floor(_col(year) / F.lit(10)) * F.lit(10)).cast("int")


def weighted_mean(rsum: str | Column = "rsum", rcnt: str | Column = "rcnt") -> Column:
    """Ratio of summed ratings to their count; null when the count is 0."""
    return F.try_divide(_col(rsum), _col(rcnt))


def display_round(x: str | Column, digits: int = 3) -> Column:
    """Half-even rounding for presentation, applied after all filtering and ranking."""
    return F.bround(_col(x), digits)


def log_bin(cnt: str | Column, mx: str | Column, bins: int = 49) -> Column:
    """Index of the logarithmic bin of ``cnt`` among ``bins`` bins spanning 1..mx.

    Bin i holds mx^(i/bins) <= cnt < mx^((i+1)/bins), decided on logarithms with
    a 1e-9 slack; the maximum lands in the last bin and mx = 1 gives bin 0.
    """
    c, m = _col(cnt), _col(mx)
    raw = F.floor(F.lit(bins) * F.log(c.cast("double")) / F.log(m.cast("double")) + F.lit(1e-9))
    return F.when(m <= 1, F.lit(0)).otherwise(F.least(F.lit(bins - 1), F.greatest(F.lit(0), raw)).cast("int"))


def log_edge(i: str | Column, mx: str | Column, bins: int = 49) -> Column:
    """Edge i of the logarithmic histogram: mx^(i/bins)."""
    return F.pow(_col(mx).cast("double"), _col(i).cast("double") / F.lit(float(bins)))
