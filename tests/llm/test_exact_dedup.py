import re

from stridelake.llm import queries
from stridelake.llm.exact_dedup import drop_exact_duplicates, exact_groups
from tests.compare import assert_matches_sql, assert_rows, collect_sorted_rows
from tests.llm.texts import CONFLICTING_COLUMN_NAMES, documents


def test_exact_duplicates_match_reference_sql_without_python_udfs(
    spark, corpus, capsys
):
    result = queries.exact_duplicates(spark, corpus)
    assert_matches_sql(result, queries.EXACT_DUPLICATES_SQL, corpus)
    result.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_each_stage_resolves_collisions_from_previous_stage(spark):
    texts = [
        "abc d",
        "abc\t\r\n d",
        "abc e",
        "xbc d",
        "abc d ",
        "ABC D",
        "abc d",
        "abc\vd",
    ]
    groups = exact_groups(documents(spark, texts), prefix_chars=3)
    assert collect_sorted_rows(groups.where("group_size > 1"), "doc_id", "keep_id") == [
        (0, 0),
        (1, 0),
        (7, 0),
    ]


def test_edge_case_rows(odd_docs):
    duplicate_rows = [
        (-5, -5, 2, True),
        (1, -5, 2, False),
        (3, 3, 2, True),
        (5, 3, 2, False),
    ]
    assert_rows(
        exact_groups(odd_docs),
        duplicate_rows + [(i, i, 1, True) for i in (2, 4, 6, 1 << 62)],
    )
    deduped_df = drop_exact_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    expected = [
        (doc_id, *CONFLICTING_COLUMN_NAMES) for doc_id in (-5, 2, 3, 4, 6, 1 << 62)
    ]
    assert_rows(deduped_df.select("doc_id", *CONFLICTING_COLUMN_NAMES), expected)
