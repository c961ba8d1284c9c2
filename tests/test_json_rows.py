"""Compare JSON validation with Python's own parser. The malformed payloads are synthetic."""

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from stridelake.operators.json_rows import parse_objects
from stridelake.plans.validation import validate_feed, validate_responses
from stridelake.schemas import FEED_SCHEMA, ID_JSON_SCHEMA, JSON, RESPONSES_SCHEMA
from tests.builders import make_df, listing, make_response
from tests.compare import collect_sorted_rows

VALID_JSON = '{"activityId":1,"startTimeLocal":"2025-01-01 00:00:00"}'
FRAGMENTS = [
    *'{}[],:" \\',
    '"x"',
    '"x":',
    "1",
    "null",
    '"values":[',
    '"_seal"',
    '"damage":',
    "]}",
]

values = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text('ab"\\é]}', max_size=3),
    lambda inner: st.lists(inner, max_size=2)
    | st.dictionaries(st.text("ab", max_size=2), inner),
    max_leaves=4,
)
objects = st.dictionaries(
    st.sampled_from(["activityId", "_seal", "damage", "values"]), values
)


@st.composite
def mutated_json(draw):
    text = json.dumps(draw(objects))
    start = draw(st.just(len(text)) | st.integers(0, len(text)))
    inserted = "".join(draw(st.lists(st.sampled_from(FRAGMENTS), max_size=6)))
    return text[:start] + inserted + text[start + draw(st.integers(0, 2)) :]


def is_single_json_object(text):
    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise LookupError("a repeated key may be read either way")
        return dict(pairs)

    try:
        return isinstance(
            json.loads(text, object_pairs_hook=reject_duplicate_keys), dict
        )
    except ValueError:
        return False
    except LookupError:
        return None


@pytest.fixture(scope="module")
def verdicts():
    validity_by_text = {}

    @settings(
        max_examples=1500,
        database=None,
        derandomize=True,
        deadline=None,
        suppress_health_check=[HealthCheck.too_slow],
    )
    @given(mutated_json())
    def collect_examples(text):
        validity_by_text[text] = is_single_json_object(text)

    collect_examples()
    return {
        text: is_valid
        for text, is_valid in validity_by_text.items()
        if is_valid is not None
    }


@pytest.mark.parametrize("schema", [JSON, ID_JSON_SCHEMA])
def test_accepts_single_json_objects_and_rejects_everything_else(
    spark, verdicts, schema
):
    parsed_df = parse_objects(make_df(spark, "payload string", zip(verdicts)), schema)
    assert set(verdicts.values()) == {True, False}
    assert (
        dict(collect_sorted_rows(parsed_df, "payload", col("record").isNotNull()))
        == verdicts
    )


def test_rejects_payloads_that_escape_the_json_wrapper(spark):
    suffixes = '],"x":[1', ',{"_seal":""}]}', f'],"values":[{VALID_JSON}', "]}"
    payloads = [VALID_JSON + suffix for suffix in suffixes]
    feed_df = make_df(
        spark, FEED_SCHEMA, [listing(i, payload) for i, payload in enumerate(payloads)]
    )
    responses_df = make_df(
        spark,
        RESPONSES_SCHEMA,
        [make_response(i, 1, payload) for i, payload in enumerate(payloads)],
    )
    for validated_df in (validate_feed(feed_df), validate_responses(responses_df)):
        assert collect_sorted_rows(validated_df, "reject_reason") == [
            ("bad_json",)
        ] * len(payloads)
