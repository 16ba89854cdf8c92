"""Tests for external tables over landed files. All files, including malformed ones, are synthetic."""

from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from landfall.sources import landing
from landfall.sources.tables import TableError
from tests.support import TOY_FEED, assert_rows, land_files, physical_plan

JANUARY = "year=2013/month=01"


@pytest.fixture
def external(database, tmp_path):
    """Return a function that lands files, defines the external table and reads it."""

    def define_and_read(files, feed=TOY_FEED):
        landing.define_external(
            database, land_files(tmp_path / "in [1]", feed, files), feed
        )
        return landing.read_external(database, feed)

    return define_and_read


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        pytest.param("B,C,A\n3,x,y\n", [("3", "x", "y")], id="header in another order"),
        pytest.param("1,2,3\n4,5,6", [("4", "5", "6")], id="first line holds data"),
        pytest.param(
            'A,B,C\n"q ""in"" q","a,b",\\\n', [('q "in" q', "a,b", "\\")], id="quoting"
        ),
        pytest.param(
            'A,B,C\n,"",NULL\n,,\n', [(None, "", "NULL"), (None,) * 3], id="no value"
        ),
        pytest.param(
            "A,B,C\n#1,  ,\tx \n", [("#1", "  ", "\tx ")], id="nothing trimmed"
        ),
        pytest.param(
            "\ufeffA,B,C\r\né,商,📦\r\n", [("é", "商", "📦")], id="CRLF and Unicode"
        ),
        pytest.param(
            "A,B,C\n\n7,x,y\n\n7,x,y\n", [("7", "x", "y")] * 2, id="blanks, repeats"
        ),
        pytest.param(
            "\n1,a,b\n2,c,d", [("1", "a", "b"), ("2", "c", "d")], id="blank first line"
        ),
        pytest.param("A,B,C\n", [], id="header only"),
        pytest.param("", [], id="empty file"),
    ],
)
def test_preserves_raw_values(external, text, expected):
    assert_rows(external({f"{JANUARY}/a.csv": text}).select(*TOY_FEED.fields), expected)


@pytest.mark.parametrize(
    "record",
    [
        *("7,x", "7,x,y,z", "7,x,y,", '7,"x"x,y', '7,a,"cut'),
        *('7,"x\nx",y', '7,x,"y\ny"', '7,a,"x\n2,b,y"'),
    ],
)
def test_malformed_record_fails_on_every_read_path(spark, external, database, record):
    external_df = external({f"{JANUARY}/bad.csv": f"A,B,C\n1,2,3\n{record}\n"})
    for df in (external_df, spark.table(landing.external_name(database, TOY_FEED))):
        for query in (df.groupBy().count(), df.select("A"), df.filter("A = '1'")):
            with pytest.raises(SparkRuntimeException, match="bad.csv"):
                query.collect()


def test_whitespace_only_line_fails_load(external):
    with pytest.raises(SparkRuntimeException, match="bad.csv"):
        external({f"{JANUARY}/bad.csv": "A,B,C\n  \n1,2,3"}).count()


def test_skips_one_header_per_file_when_files_share_a_task(external, settings):
    settings("spark.sql.files.openCostInBytes", 0)
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    df = external({f"{JANUARY}/{n}.csv": f"{n},,\n{n},,\n{n},," for n in range(40)})
    assert df.rdd.getNumPartitions() < 40 and "Exchange" not in physical_plan(df)
    expected = [(str(n),) for n in range(40) if str(n) > "3"] * 2
    assert_rows(df.filter("A > '3'").select("A"), expected)


def test_multi_line_feed_allows_quoted_newlines(spark, external, database):
    external_df = external(
        {f"{JANUARY}/a.csv": 'A,B,C\n"x\ny","\n",\n'},
        replace(TOY_FEED, multi_line=True),
    )
    for df in (external_df, spark.table(landing.external_name(database, TOY_FEED))):
        assert_rows(df.select(*TOY_FEED.fields), [("x\ny", "\n", None)])


def test_skips_hidden_files_and_other_years_and_keeps_partition_values_as_strings(
    external,
):
    names = ["2013/month=01/a", "2013/month=1/a", "2016/month=06/a", "2014/month=01/a"]
    names += ["2013/month=01/_manifest", "2013/month=01/.partial"]
    files = {f"year={name}.csv": "A,B,C\n1,2,3\n" for name in names}
    assert_rows(
        landing.count_rows_by_folder(
            external(files, TOY_FEED.over(["2016", "2013", "2016"]))
        ),
        [("2013", "01", 1), ("2013", "1", 1), ("2016", "06", 1)],
    )


def test_skips_header_once_when_file_has_many_splits(external, settings):
    settings("spark.sql.files.maxPartitionBytes", 1000)
    df = external(
        {f"{JANUARY}/a.csv": "A,B,C\n" + "".join(f"{n},x,y\n" for n in range(999))}
    )
    assert df.rdd.getNumPartitions() > 5
    assert_rows(df.select("A"), [(str(n),) for n in range(999)])


def test_month_filter_prunes_partitions(spark, external, database):
    files = {
        f"{JANUARY}/not-gzip.csv.gz": "x",
        "year=2013/month=4/a.csv": "A,B,C\n1,2,3",
    }
    for df in (external(files), spark.table(landing.external_name(database, TOY_FEED))):
        assert_rows(
            df.filter(landing.in_months(2013, [4, 5, 6])),
            [("1", "2", "3", "2013", "4")],
        )


def test_each_read_discovers_new_files_and_partitions(
    spark, external, database, tmp_path
):
    count_sql = f"SELECT count(*) FROM {landing.external_name(database, TOY_FEED)}"
    assert (
        external({f"{JANUARY}/a.csv": ""}).count()
        == spark.sql(count_sql).first()[0]
        == 0
    )
    new_files = dict.fromkeys(
        [f"{JANUARY}/b.csv", "year=2013/month=02/a.csv"], "A,B,C\n1,2,3"
    )
    land_files(tmp_path / "in [1]", TOY_FEED, new_files)
    assert (
        landing.read_external(database, TOY_FEED).count()
        == spark.sql(count_sql).first()[0]
        == 2
    )


def test_failed_redefinition_preserves_existing_table(
    spark, external, database, monkeypatch
):
    external({f"{JANUARY}/a.csv": "A,B,C\n1,2,3"})
    monkeypatch.setattr(landing, "_external_query", lambda *_: "SELECT no_such_column")
    with pytest.raises(AnalysisException):
        external({})
    assert spark.table(landing.external_name(database, TOY_FEED)).count() == 1


def test_redefinition_repoints_table_without_deleting_files(spark, external, database):
    external(
        {f"{JANUARY}/a.csv": "A,B,C\nold,,", "year=2016/month=01/a.csv": "A,B,C\nnew,,"}
    )
    external({}, TOY_FEED.over(["2016"]))
    assert_rows(spark.sql(f"SELECT A FROM {database.name}.ext_toy"), [("new",)])
    assert_rows(external({}).select("A"), [("old",)])


def test_does_not_drop_managed_table_with_same_name(spark, external, database):
    table_name = landing.external_name(database, TOY_FEED)
    spark.range(1).write.saveAsTable(table_name)
    with pytest.raises(TableError, match="not an external table"):
        external({f"{JANUARY}/a.csv": "A,B,C\n"})
    assert_rows(spark.table(table_name), [(0,)])


def test_sql_reads_use_same_strict_parsing(spark, external, database):
    table_name = landing.external_name(database, TOY_FEED)
    external({f"{JANUARY}/a.csv": 'A,B,C\n,"","a ""b"" \\"\n'})
    assert_rows(spark.table(table_name), [(None, "", 'a "b" \\', "2013", "01")])
    external({f"{JANUARY}/bad.csv": "A,B,C\n1,2\n"})
    with pytest.raises(SparkRuntimeException, match="bad.csv"):
        spark.table(table_name).count()


def test_rejects_missing_year_partition(external):
    with pytest.raises(landing.LayoutError, match="year=1999"):
        external({f"{JANUARY}/a.csv": "A,B,C\n"}, TOY_FEED.over(["2013", "1999"]))


def test_rejects_partition_levels_below_month(spark, external, database):
    with pytest.raises(landing.LayoutError, match="day"):
        external({f"{JANUARY}/day=02/a.csv": "A,B,C\n1,2,3"})
    with pytest.raises(SparkRuntimeException, match="day=02/a.csv has folder levels"):
        spark.table(landing.external_name(database, TOY_FEED)).count()
    with pytest.raises(
        SparkRuntimeException, match="CONFLICTING_PARTITION_COLUMN_NAMES"
    ):
        external({f"{JANUARY}/a.csv": "A,B,C\n1,2,3"})
