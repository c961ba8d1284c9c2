import re

import corpus_pipeline
from stridelake.llm.queries import load
from stridelake.scratch import materialize
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.test_near_dedup import brute_force_near_dedup
from tests.llm.test_packing import expected_pieces, checked_sequence_lengths
from tests.llm.texts import CONFLICTING_COLUMN_NAMES, split_words


def staged(spark, docs, dataset_dir):
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], dataset_dir)))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return results[1:]


def test_each_stage_output_on_corpus_with_edge_case_rows(
    spark, data_dir, odd_docs, tokenizer
):
    dataset_dir = str(data_dir / "sf0.001")
    edge_case_docs = odd_docs.withColumn("doc_id", odd_docs.doc_id + 10_000)
    docs = load(spark, dataset_dir, "documents").unionByName(
        edge_case_docs, allowMissingColumns=True
    )
    *filtered_dfs, packed_df = staged(spark, docs, dataset_dir)
    quality_filtered, exact_deduped, near_deduped, passage_deduped = (
        {
            doc_id: text or ""
            for doc_id, text in collect_sorted_rows(df, "doc_id", "text")
        }
        for df in filtered_dfs
    )
    assert (
        len(quality_filtered) > len(exact_deduped) > len(near_deduped)
        and near_deduped != passage_deduped
    )
    labels = collect_sorted_rows(
        load(spark, dataset_dir, "labels"), "doc_id", "quality"
    )
    assert all((doc_id in quality_filtered) == label for doc_id, label in labels)
    min_id_by_text = {
        re.sub(r"[ \t-\r]+", " ", quality_filtered[i]): i
        for i in sorted(quality_filtered, reverse=True)
    }
    assert exact_deduped.keys() == set(min_id_by_text.values())
    assert near_deduped.keys() == {
        doc_id
        for doc_id, _, _, is_canonical in brute_force_near_dedup(exact_deduped)
        if is_canonical
    }

    first_doc_by_window = {}
    for doc_id, words in zip(
        passage_deduped, map(split_words, passage_deduped.values())
    ):
        for pos in range(len(words) - 49):
            assert (
                first_doc_by_window.setdefault(tuple(words[pos : pos + 50]), doc_id)
                == doc_id
            )
    assert set(
        collect_sorted_rows(
            filtered_dfs[-1].where("doc_id > 9000"), *CONFLICTING_COLUMN_NAMES
        )
    ) == {CONFLICTING_COLUMN_NAMES}
    assert_rows(
        packed_df.drop("ids_crc32", "sequence_id", "offset"),
        expected_pieces(tokenizer, passage_deduped),
    )
    assert checked_sequence_lengths(packed_df)


def test_every_stage_handles_empty_input(spark, corpus, odd_docs):
    assert all(result.isEmpty() for result in staged(spark, odd_docs.limit(0), corpus))
