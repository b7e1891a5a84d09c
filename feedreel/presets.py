"""Feed presets: everything that is specific to one paged, nested feed.

A preset names the record schema of a page's ``results`` array, the record key,
the array of lookup codes, the image columns and their link prefix, and the
ordered columns of the curated table. The operators stay generic; the movie and
tv presets below describe the media-catalog discovery feed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Link prefix of the published catalog's image columns (no scheme, as published).
IMAGE_PREFIX = "www.themoviedb.org/t/p/w600_and_h900_bestv2"

# Sentinel written for missing text in the curated catalog.
EMPTY = "empty"

# Separator used when an array is rendered as text.
LIST_SEP = ", "

# The catalog's genre lookup as (code, English name), in the order the feed documents it.
GENRES = [
    (28, "Action"),
    (12, "Adventure"),
    (16, "Animation"),
    (35, "Comedy"),
    (80, "Crime"),
    (99, "Documentary"),
    (18, "Drama"),
    (10751, "Family"),
    (14, "Fantasy"),
    (36, "History"),
    (27, "Horror"),
    (10402, "Music"),
    (9648, "Mystery"),
    (10749, "Romance"),
    (878, "Science Fiction"),
    (10770, "TV Movie"),
    (53, "Thriller"),
    (10752, "War"),
    (37, "Western"),
]

MOVIE_RECORD = T.StructType(
    [
        T.StructField("adult", T.BooleanType()),
        T.StructField("backdrop_path", T.StringType()),
        T.StructField("genre_ids", T.ArrayType(T.LongType())),
        T.StructField("id", T.LongType()),
        T.StructField("original_language", T.StringType()),
        T.StructField("original_title", T.StringType()),
        T.StructField("overview", T.StringType()),
        T.StructField("popularity", T.DoubleType()),
        T.StructField("poster_path", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("video", T.BooleanType()),
        T.StructField("vote_average", T.DoubleType()),
        T.StructField("vote_count", T.LongType()),
    ]
)

TV_RECORD = T.StructType(
    [
        T.StructField("adult", T.BooleanType()),
        T.StructField("backdrop_path", T.StringType()),
        T.StructField("first_air_date", T.StringType()),
        T.StructField("genre_ids", T.ArrayType(T.LongType())),
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("origin_country", T.ArrayType(T.StringType())),
        T.StructField("original_language", T.StringType()),
        T.StructField("original_name", T.StringType()),
        T.StructField("overview", T.StringType()),
        T.StructField("popularity", T.DoubleType()),
        T.StructField("poster_path", T.StringType()),
        T.StructField("vote_average", T.DoubleType()),
        T.StructField("vote_count", T.LongType()),
    ]
)


def page_schema(record: T.StructType) -> T.StructType:
    """Schema of one response page whose ``results`` hold ``record`` structs."""
    return T.StructType(
        [
            T.StructField("page", T.LongType()),
            T.StructField("results", T.ArrayType(record)),
            T.StructField("total_pages", T.LongType()),
            T.StructField("total_results", T.LongType()),
        ]
    )


@dataclass(frozen=True)
class FeedPreset:
    """What the generic curation needs to know about one kind of feed."""

    kind: str
    record: T.StructType
    key: str = "id"
    codes: str = "genre_ids"
    label: str = "genre"
    image_columns: tuple[str, ...] = ()
    image_prefix: str = IMAGE_PREFIX
    blank_to_empty: tuple[str, ...] = ()
    list_columns: tuple[str, ...] = ()
    output: tuple[str, ...] = ()

    @property
    def page(self) -> T.StructType:
        return page_schema(self.record)


MOVIE = FeedPreset(
    kind="movie",
    record=MOVIE_RECORD,
    image_columns=("backdrop_path", "poster_path"),
    blank_to_empty=("overview",),
    output=(
        "backdrop_path",
        "genre_ids",
        "id",
        "original_language",
        "original_title",
        "overview",
        "popularity",
        "poster_path",
        "release_date",
        "title",
        "vote_average",
        "vote_count",
        "genre",
    ),
)

TV = FeedPreset(
    kind="tv",
    record=TV_RECORD,
    list_columns=("origin_country",),
    output=(
        "id",
        "name",
        "original_name",
        "first_air_date",
        "original_language",
        "origin_country",
        "popularity",
        "vote_average",
        "vote_count",
        "genre_ids",
        "genre",
    ),
)

PRESETS = {"movie": MOVIE, "tv": TV}


def landed_page_files(record: T.StructType = MOVIE_RECORD) -> T.StructType:
    """Schema of typed landed page files: the page plus its file name and landing time."""
    return T.StructType([T.StructField("file_name", T.StringType()), T.StructField("landed_at", T.TimestampType()), *page_schema(record).fields])


# Schema of raw landed objects: one row per object with its body text.
LANDED_OBJECT = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("body", T.StringType()),
    ]
)
