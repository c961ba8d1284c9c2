"""FIT format tests. All recordings are synthetic, and any corruption is intentional."""

import io
import struct
import tracemalloc

import pytest
from hypothesis import settings
from hypothesis import strategies as st
from stridelake.sources.recordings import extract_recording
from tests import plain
from tests.builders import (
    make_archive,
    make_fit_block,
    make_fit_definition,
    make_fit_message,
    make_recording,
)

deterministic_settings = settings(deadline=None, database=None, derandomize=True)


def whole(stream):
    return stream.read()


@st.composite
def blocks(draw):
    """Generate FIT blocks with varied message types, fields, byte orders and timestamp encodings.

    Local message types may be reused within a block.
    """
    messages = []
    for _ in range(draw(st.integers(0, 4))):
        field_names = draw(
            st.lists(st.sampled_from(list(plain.FIT_FIELDS)), unique=True)
        )
        local_type = draw(st.integers(0, 3))
        extra_field_sizes = draw(st.lists(st.integers(1, 5), max_size=2))
        message_number = draw(st.sampled_from([20, 20, 21, 300]))
        byte_order = draw(st.sampled_from("<>"))
        messages.append(
            make_fit_definition(
                field_names, local_type, message_number, byte_order, extra_field_sizes
            )
        )
        for _ in range(draw(st.integers(0, 6))):
            sentinels = {name: plain.FIT_FIELDS[name][2] for name in field_names}
            values = {
                n: draw(st.just(sentinel) | st.integers(0, sentinel // 2))
                for n, sentinel in sentinels.items()
            }
            header = draw(
                st.just(local_type)
                | st.integers(0x80 | local_type << 5, 0x9F | local_type << 5)
            )
            messages.append(
                make_fit_message(values, header, byte_order)
                + bytes(sum(extra_field_sizes))
            )
    return make_fit_block(*messages, header_size=draw(st.sampled_from([12, 14])))


def test_extracts_first_fit_member_case_insensitively():
    content = make_archive({"x.txt": b"0", "z/B.Fit": b"1", "a.fit": b"2"})
    assert extract_recording(content, whole) == ("extracted", "z/B.Fit", b"1")


def test_extracting_corrupt_archive_never_raises_or_returns_wrong_data():
    data = make_recording(*range(100, 130))
    content = make_archive({"1.fit": data})
    for offset in range(len(content)):
        for mask in (0x01, 0x04, 0x80, 0xFF):
            corrupted = (
                content[:offset]
                + bytes([content[offset] ^ mask])
                + content[offset + 1 :]
            )
            assert extract_recording(corrupted, whole).data in (None, data)
