import pytest

from landfall.feeds import FEEDS, Feed, feeds_from_json
from landfall.sources.exports import feed_schema
from tests.support import fixture_data_dir


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_declared_schema_matches_data(spark, feed):
    df = spark.read.parquet(f"{fixture_data_dir('sf0.001')}/{feed.name}.parquet")
    assert df.schema.simpleString() == feed_schema(feed).simpleString()


def test_only_invoice_feeds_load_two_years():
    two_year_feeds = {feed.name for feed in FEEDS if feed.years == ("2013", "2016")}
    assert two_year_feeds == {"sales_invoice", "sales_invoice_line"}
    assert all(
        feed.years == ("2013",) for feed in FEEDS if feed.name not in two_year_feeds
    )


def test_feeds_can_be_declared_in_settings():
    settings = """[
        {"name": "vans", "folder": "csv/vans/", "years": [2020], "fields": ["Id", "Plate"]}
    ]"""
    assert feeds_from_json(settings) == (
        Feed("vans", "csv/vans", ("2020",), ("Id", "Plate")),
    )


@pytest.mark.parametrize(
    "mistake",
    [
        {"name": "two words"},
        {"years": ()},
        {"years": ("20*",)},
        {"fields": ("Id", "id")},
        {"fields": ("Id", "Month")},
        {"version_time": "Other"},
    ],
)
def test_invalid_feed_definition_is_rejected(mistake):
    valid_kwargs = {
        "name": "vans",
        "folder": "csv/vans",
        "years": ("2020",),
        "fields": ("Id",),
    }
    with pytest.raises(ValueError):
        Feed(**valid_kwargs | mistake)
