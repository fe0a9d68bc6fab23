"""The algorithms that run inside one task, against their definitions."""

import os
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import reference_shingles, reference_component_ids
from tillstar.llm.bwt_merge import END, Transform, merge
from tillstar.llm.byte_cnn import PADDING, Architecture, ByteCNN, split_into_windows
from tillstar.llm.divide_skip import all_links, find_component_roots, merge_skip
from tillstar.llm.fm_index import FMIndex
from tillstar.llm.minimizers import fingerprint_runs
from tillstar.llm.packing import BestFitPacker
from tillstar.llm.ragged import Ragged
from tillstar.llm.shingles import shingle_sets
from tillstar.llm.suffixes import suffix_array

property_test_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)
symbols = st.lists(st.integers(1, 3), max_size=60)


def make_ragged(rows: list, dtype=np.int64) -> Ragged:
    return Ragged.of_lengths(
        np.array([value for row in rows for value in row], dtype),
        [len(row) for row in rows],
    )


@property_test_settings
@given(st.lists(st.sampled_from([0, 1, 2, 70_000]), max_size=90))
def test_suffixes_come_out_sorted(text):
    assert suffix_array(np.array(text, np.int64)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@property_test_settings
@given(
    symbols,
    st.lists(
        st.lists(st.integers(0, 5), min_size=1, max_size=4), min_size=1, max_size=8
    ),
)
def test_the_fm_index_locates_every_occurrence(text, phrases):
    index = FMIndex(np.array(text * 3, np.int32), sample_rate=4)
    wanted = make_ragged(phrases)
    for phrase, low, high in zip(
        phrases, *index.search(wanted.values, wanted.offsets[:-1], wanted.offsets[1:])
    ):
        expected = [
            start
            for start in range(3 * len(text))
            if (text * 3)[start : start + len(phrase)] == phrase
        ]
        assert sorted(index.locate(np.arange(low, high))) == expected


@property_test_settings
@given(
    st.lists(st.lists(symbols, min_size=1, max_size=3), min_size=1, max_size=4),
    st.sampled_from([1, 3, 70]),
)
def test_merged_transforms_have_the_order_and_prefixes_of_one_sort(shards, max_depth):
    text, transforms = [], []
    for strings in shards + shards[:1]:
        shard = [symbol for string in strings for symbol in [*string, END]]
        transforms.append(Transform.of_shard(np.array(shard, np.uint16), len(text)))
        text += shard
    merged, common = merge(transforms, max_depth)

    suffixes = [
        text[start : text.index(END, start)][:max_depth] for start in merged.positions
    ]
    assert sorted(merged.positions) == list(range(len(text)))
    assert suffixes == sorted(suffixes)
    assert merged.symbols.tolist() == [text[start - 1] for start in merged.positions]
    assert common.tolist() == [0] + [
        len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]


@property_test_settings
@given(
    st.lists(st.text("ab", max_size=50), max_size=4),
    st.sampled_from([(6, 2), (12, 9), (5, 5), (1, 1)]),
)
def test_every_repeated_window_lies_in_a_run_that_is_not_unique(texts, sizes):
    window, gram = sizes
    runs = fingerprint_runs(
        make_ragged([text.encode() for text in texts], np.uint8), window, gram
    )
    found = [
        (texts[owner][start : start + window], run)
        for run, (owner, first, end) in enumerate(zip(runs.owner, runs.first, runs.end))
        for start in range(first, end)
    ]
    assert [content for content, _ in found] == [
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    ]
    for (one, one_run), (other, other_run) in combinations(found, 2):
        if one == other:
            assert runs.fingerprint[one_run] == runs.fingerprint[other_run]
            assert one_run != other_run or runs.recurs[one_run]


@property_test_settings
@given(
    st.lists(st.sets(st.integers(0, 20), min_size=1), max_size=7),
    st.integers(1, 5),
    st.sets(st.integers(0, 20)),
)
def test_merge_skip_finds_what_counting_finds(lists, threshold, unwanted):
    entries = make_ragged([sorted(members) for members in lists])
    wanted = bytearray(n not in unwanted for n in range(18))
    found = merge_skip(
        entries.values.tolist(),
        zip(entries.offsets, entries.offsets[1:]),
        threshold,
        wanted,
    )
    counts = sorted(Counter(entries.values.tolist()).items())
    assert list(found) == [
        (n, count) for n, count in counts if count >= threshold and n < 18 and wanted[n]
    ]


@property_test_settings
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=12),
    st.sampled_from([30, 50, 80, 100]),
)
def test_divide_skip_finds_exactly_the_similar_pairs(sets, percent):
    expected = {
        (i, j, len(sets[i] & sets[j]))
        for i, j in combinations(range(len(sets)), 2)
        if 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])
    }
    block = make_ragged([sorted(members) for members in sets])
    assert set(all_links(block, percent)) == expected
    components = reference_component_ids(
        range(len(sets)), [link[:2] for link in expected]
    )
    assert find_component_roots(block, percent).tolist() == list(components.values())


@property_test_settings
@given(
    st.lists(
        st.one_of(st.none(), st.text("aAbÉ \t\n\x1c\xa0", max_size=25)),
        min_size=1,
        max_size=5,
    ),
    st.integers(1, 5),
)
def test_shingle_hashes_overlap_as_the_shingles_do(texts, width):
    hashed = shingle_sets(
        Ragged.of_binary(pa.array(texts, pa.string()).cast(pa.binary())), width
    )
    plain = [reference_shingles(text, width) for text in texts]
    assert hashed.lengths.tolist() == list(map(len, plain))
    for i, j in combinations(range(len(texts)), 2):
        assert len(set(hashed[i]) & set(hashed[j])) == len(plain[i] & plain[j])


@property_test_settings
@given(st.lists(st.integers(1, 16), max_size=60))
def test_best_fit_takes_the_tightest_bin_and_opens_one_only_when_none_fits(lengths):
    bins, filled = BestFitPacker(16), []
    for length in lengths:
        tightest = max((used for used in filled if used + length <= 16), default=0)
        chosen, offset = bins.place(length)
        filled += [0] * (chosen == len(filled))
        assert offset == filled[chosen] == tightest
        filled[chosen] += length


def test_best_fit_refuses_what_no_bin_can_hold():
    with pytest.raises(ValueError, match="does not fit"):
        BestFitPacker(16).place(17)


@property_test_settings
@given(st.lists(st.integers(0, 40), min_size=1, max_size=5))
def test_windows_show_the_filters_every_gram_of_every_text(lengths):
    texts = [list(range(length)) for length in lengths]
    windows, owner = split_into_windows(
        make_ragged(texts, np.uint8), window=8, overlap=2
    )
    for number, text in enumerate(texts):
        seen = {
            tuple(window[i : i + 3])
            for window in windows[owner == number]
            for i in range(6)
        }
        assert {gram for gram in seen if PADDING not in gram} == {
            tuple(text[i : i + 3]) for i in range(len(text) - 2)
        }


def test_the_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteCNN(
        3, Architecture(window=12, embedding_size=3, widths=(2, 3), filters_per_width=2)
    )
    network.weights["output"] = rng.normal(size=(4, 3))
    windows = rng.integers(0, 6, (5, 12))
    labels = rng.integers(0, 3, 5)

    def loss() -> float:
        return -np.log(network.predict(windows)[np.arange(5), labels]).mean()

    for name, gradient in network.gradients(windows, labels).items():
        direction = gradient / np.linalg.norm(gradient)
        before = network.weights[name]
        network.weights[name] = before + 1e-3 * direction
        higher = loss()
        network.weights[name] = before - 1e-3 * direction
        assert (higher - loss()) / 2e-3 == pytest.approx(
            np.linalg.norm(gradient), rel=0.02
        )
        network.weights[name] = before
