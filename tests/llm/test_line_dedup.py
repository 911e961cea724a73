import random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_text,
    sample_texts,
    add_typos,
    write_documents,
)
from tests.support import assert_same_rows, executed_plan, collect_rows
from trackpulse.llm import edit_join, line_dedup, long_edit_join
from trackpulse.llm.edit_band import (
    EditTolerance,
    within_edit_distance,
    within_edit_distance_batch,
)
from trackpulse.llm.edit_join import segment_probes
from trackpulse.llm.line_dedup import (
    LineMatchConfig,
    dedup_lines,
    remove_duplicate_lines,
)
from trackpulse.llm.queries import deduplicated_lines
from trackpulse.llm.segment_census import SharedSegmentDetector
from trackpulse.session import session_settings
from trackpulse.sources import scratch


def edit_distance(a, b):
    prev_row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
        prev_row = row
    return prev_row[-1]


def brute_force(rows, max_edits, min_length):
    def is_near_duplicate(a, b):
        is_comparable = (
            min(len(a), len(b)) >= min_length and abs(len(a) - len(b)) <= max_edits
        )
        return is_comparable and edit_distance(a, b) <= max_edits

    seen_lines = set()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        lines = [] if text is None else text.split("\n")
        retained_lines, n_exact, n_near = [], 0, 0
        for line in lines:
            if line in seen_lines:
                n_exact += 1
            elif line.strip() and any(
                is_near_duplicate(line, other) for other in seen_lines
            ):
                n_near += 1
            else:
                retained_lines.append(line)
            if line.strip():
                seen_lines.add(line)
        yield doc_id, None if text is None else "\n".join(retained_lines), len(
            lines
        ), n_exact, n_near


short_texts = st.text("ab😀", max_size=12)


@settings(deadline=None, max_examples=1500)
@given(short_texts, short_texts, st.integers(0, 6))
def test_banded_edit_distance_matches_full_matrix(a, b, max_edits):
    assert within_edit_distance(a, b, max_edits) == (edit_distance(a, b) <= max_edits)


@settings(deadline=None, max_examples=500)
@given(st.integers(0, 10_000), st.integers(0, 4))
def test_longer_line_probes_a_segment_of_its_shorter_near_duplicate(seed, max_edits):
    rng = random.Random(seed)
    line = random_text(rng, 6)
    shorter, longer = sorted([line, add_typos(rng, line, max_edits)], key=len)
    segments = {
        (i, shorter[a:b])
        for i, _, a, b, is_index in segment_probes(len(shorter), max_edits, 5)
        if is_index
    }
    assert len(segments) == max_edits + 1
    assert segments & {
        (i, longer[a:b]) for i, _, a, b, _ in segment_probes(len(longer), max_edits, 5)
    }


@pytest.mark.parametrize(
    "matching",
    [
        LineMatchConfig(),
        LineMatchConfig(3, 10, crowd_rows=10, tile_rows=5, block_bytes=900),
        LineMatchConfig(0, 1),
    ],
    ids=["production", "tiny tiles", "exact only"],
)
def test_matches_brute_force(spark, matching):
    rng = random.Random(4)
    base_lines = [random_text(rng, rng.randint(1, 7)) for _ in range(12)] + [
        " " * 30,
        "",
    ]
    texts = [
        "\n".join(
            add_typos(rng, rng.choice(base_lines), rng.choice([0, 0, 1, 2, 3, 4]))
            for _ in range(rng.randint(1, 7))
        )
        for _ in range(70)
    ]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS], -5),
        (None, base_lines[0] + "\nonly here"),
    ]
    rng.shuffle(rows)
    expected = brute_force(rows, matching.max_edits, matching.min_length)
    assert_same_rows(dedup_lines(create_documents_df(spark, rows), matching), expected)


def test_long_lines_with_few_replaced_words_are_near_duplicates(spark, tmp_path):
    rng = random.Random(2)
    lines = [random_text(rng, n_words) for n_words in (40, 80, 150, 1500)]

    def replace_words(line, positions):
        return " ".join(
            "XXXXXX" if position in positions else word
            for position, word in enumerate(line.split())
        )

    duplicates = [
        replace_words(lines[0], [7]),
        *[replace_words(line, [0, 60]) for line in lines[1:]],
    ]
    non_duplicates = [replace_words(line, range(0, 1500, 6)) for line in lines]
    result = deduplicated_lines(
        spark, write_documents(tmp_path, enumerate(lines + non_duplicates + duplicates))
    )
    assert [
        text for _, text in sorted(collect_rows(result, "doc_id", "text"))
    ] == lines + non_duplicates + [""] * len(duplicates)


@pytest.mark.parametrize(
    "matching",
    [
        LineMatchConfig(),
        LineMatchConfig(crowd_rows=10, block_bytes=9000, tile_bytes=3000),
    ],
)
def test_edit_threshold_is_five_percent_of_longer_line(spark, matching):
    rng, lines = random.Random(3), []
    # Synthetic lines with edit counts on either side of the threshold, at lengths where the threshold increases.
    for length in [30, *range(56, 62), *range(74, 83), 95, 99, 100, 120, 190, 200, 400]:
        for n_edits in range(length // 20, length // 20 + 3):
            line, other = (random_text(rng, length)[:length] for _ in range(2))
            edited_chars = list(other)
            for i in range(n_edits):
                edited_chars[length * (2 * i + 1) // (2 * n_edits)] += "😀"
            lines += [
                line,
                add_typos(rng, line, n_edits),
                add_typos(rng, line, n_edits),
                other,
                "".join(edited_chars),
            ]
    lines = list(
        dict.fromkeys(
            lines + [add_typos(rng, "ha " * 50, rng.randint(3, 9)) for _ in range(20)]
        )
    )
    rng.shuffle(lines)
    expected = [
        (
            n,
            int(
                any(
                    within_edit_distance(
                        line, other, max(2, len(line) // 20, len(other) // 20)
                    )
                    for other in lines[:n]
                )
            ),
        )
        for n, line in enumerate(lines)
    ]
    assert_same_rows(
        collect_rows(
            dedup_lines(create_documents_df(spark, enumerate(lines)), matching),
            "doc_id",
            "n_near",
        ),
        expected,
    )


def test_large_cluster_of_long_near_duplicates_avoids_all_pairs_comparison(monkeypatch):
    rng = random.Random(5)
    line = random_text(rng, 60)
    sizes = []
    ranges = long_edit_join.ranges
    monkeypatch.setattr(
        long_edit_join,
        "ranges",
        lambda starts, counts: sizes.append(counts.sum()) or ranges(starts, counts),
    )
    # Synthetic near duplicates of a single line.
    cluster = [line, *[add_typos(rng, line, 5) for _ in range(3000)]]
    assert (
        long_edit_join.flag_near_duplicates(cluster, EditTolerance(2, 5)).tolist()
        == [False] + [True] * 3000
    )
    assert sum(sizes) < 200 * len(cluster)


def test_only_long_lines_with_candidate_matches_are_assigned_to_tiles(
    spark, monkeypatch
):
    rng = random.Random(6)
    replica_counts = []
    map_tiles = long_edit_join.map_tiles

    def count_replicas(entries, *args, **kwargs):
        replica_counts.append(entries.agg(F.sum("index_groups")).first()[0])
        return map_tiles(entries, *args, **kwargs)

    monkeypatch.setattr(long_edit_join, "map_tiles", count_replicas)
    lines = [random_text(rng, 100)[:400] for _ in range(1500)]
    # Apply the maximum allowed number of synthetic typos, spaced to alter as many segments as possible.
    edited = [
        "".join("#" if i % 20 == n % 20 else c for i, c in enumerate(lines[n]))
        for n in range(60)
    ]
    result = dedup_lines(
        create_documents_df(spark, enumerate(lines + edited)),
        LineMatchConfig(tile_bytes=60_000),
    )
    assert [
        n_near for _, n_near in sorted(collect_rows(result, "doc_id", "n_near"))
    ] == [0] * 1500 + [1] * 60
    assert replica_counts[0] < 300


def test_tile_search_uses_bounded_passes_and_persists_only_removals(
    spark, monkeypatch, tmp_path
):
    rng = random.Random(9)
    pass_bytes = []
    map_tiles = long_edit_join.map_tiles

    def record_pass_bytes(entries, *args, **kwargs):
        pass_bytes.append(entries.agg(F.sum("bytes")).first()[0])
        return map_tiles(entries, *args, **kwargs)

    monkeypatch.setattr(long_edit_join, "map_tiles", record_pass_bytes)
    monkeypatch.setattr(scratch, "checkpoint_root", lambda _: str(tmp_path))
    lines = [random_text(rng, 100)[:400] for _ in range(300)]
    # One synthetic near duplicate per line.
    edited = [f"{line[:200]}#####{line[205:]}" for line in lines]
    result = dedup_lines(
        create_documents_df(spark, enumerate(lines + edited)),
        LineMatchConfig(min_pass_bytes=1),
    )
    assert [
        text for _, text in sorted(collect_rows(result, "doc_id", "text"))
    ] == lines + [""] * len(edited)
    assert max(pass_bytes) < sum(map(len, lines + edited)) / 2
    (removals_dir,) = tmp_path.iterdir()
    assert spark.read.parquet(str(removals_dir / "rows")).columns == [
        "block",
        "line",
        "is_near",
    ]


@pytest.mark.parametrize("alphabet", ["ab", "abcdef漢", "abc😀"])
def test_batch_edit_distance_matches_scalar_version(alphabet):
    rng = random.Random(7)
    # Synthetic strings and typos.
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 400))) for _ in range(400)]
    max_edits = [rng.randint(0, 80) for _ in texts]
    texts += [
        add_typos(rng, text, limit + rng.randint(0, 12))
        for text, limit in zip(texts, max_edits, strict=True)
    ]
    expected = np.array(
        [
            within_edit_distance(texts[n], texts[n + 400], max_edits[n])
            for n in range(400)
        ]
    )
    is_match, is_unresolved = within_edit_distance_batch(
        texts, np.arange(400), np.arange(400, 800), np.array(max_edits)
    )
    assert (is_match == expected)[~is_unresolved].all() and is_unresolved.sum() < 80


def test_line_removal_preserves_other_columns_and_drops_emptied_documents(spark):
    long_line = random_text(random.Random(1), 40_000)
    rows = [
        (1, "menu\nfirst"),
        (1, "menu\nfirst"),
        (2, "menu\n\nfirst"),
        (3, None),
        (4, ""),
        (5, long_line),
    ]
    docs = create_documents_df(spark, [*rows, (6, f"X{long_line[1:]}Y\nmenu\nlast")])
    result = remove_duplicate_lines(docs)
    assert result.dtypes == docs.dtypes
    expected = [(1, "menu\nfirst"), (3, None), (4, ""), (5, long_line), (6, "last")]
    actual = collect_rows(result, "doc_id", "text", "n_exact", "a.b")
    assert_same_rows(actual, [(*row, "extra", "extra") for row in expected])


def test_splits_templated_lines_into_small_groups_without_missing_matches(
    spark, monkeypatch
):
    rng = random.Random(8)
    fields = [
        ("".join(rng.choices(ascii_lowercase, k=9)), rng.getrandbits(40))
        for _ in range(9000)
    ]
    lines = [
        f"Posted in the forum by {name} and filed under the number {number:010x}."
        for name, number in fields
    ]
    edited = [add_typos(rng, line, rng.randint(1, 2)) for line in lines[:3]]
    edited += [
        line[: n % 70] + "X" + line[n % 70 + 1 :] for n, line in enumerate(lines[3:300])
    ]
    edited += [
        line[:24] + add_typos(rng, line[24:29], 1) + line[29:-5] + "X" + line[-4:]
        for line in lines[300:600]
    ]
    pair_counts, with_grid = [], edit_join.with_grid

    def count_pairs(entries, *args):
        pairs_per_key = entries.groupBy("key").agg(
            (F.count_if("is_index") * F.count("*")).alias("pairs")
        )
        pair_counts.append(pairs_per_key.agg(F.sum("pairs")).first()[0])
        return with_grid(entries, *args)

    monkeypatch.setattr(edit_join, "with_grid", count_pairs)
    result = dedup_lines(create_documents_df(spark, enumerate(lines + edited)))
    assert [
        text for _, text in sorted(collect_rows(result, "doc_id", "text"))
    ] == lines + [""] * len(edited)
    assert pair_counts[0] < 100 * len(lines)


def test_handles_empty_input(spark):
    assert dedup_lines(create_documents_df(spark, [])).count() == 0


def test_sample_lines_are_deduplicated_and_search_scans_input_once(
    spark, sample_dir, monkeypatch
):
    search_dfs, store = [], line_dedup.store_findings
    monkeypatch.setattr(
        line_dedup,
        "store_findings",
        lambda df, label: search_dfs.append(df) or store(df, label),
    )
    result = deduplicated_lines(spark, sample_dir)
    texts = dict(collect_rows(result, "doc_id", "text"))
    lines = [
        line for text in texts.values() for line in text.split("\n") if line.strip()
    ]
    assert texts.keys() == dict(sample_texts(sample_dir)).keys()
    assert len(lines) == len(set(lines))
    search_dfs[0].toArrow()
    assert (
        executed_plan(search_dfs[0]).split("== Initial Plan ==")[0].count("FileScan")
        == 1
    )


def test_search_sorts_digests_once_and_processes_each_block_three_times(
    spark, monkeypatch
):
    search_dfs, store = [], line_dedup.store_findings
    monkeypatch.setattr(
        line_dedup,
        "store_findings",
        lambda df, label: search_dfs.append(df) or store(df, label),
    )
    dedup_lines(create_documents_df(spark, [(1, "menu\nfirst"), (2, "menu\nsecond")]))
    search_dfs[0].toArrow()
    plan = executed_plan(search_dfs[0]).split("== Initial Plan ==")[0]
    assert plan.count("Window [") == 1
    assert plan.count("GroupsInArrow [block") == 3


def test_task_count_is_capped_at_core_count_for_few_tiles(spark, monkeypatch):
    n_cores = spark.sparkContext.defaultParallelism
    task_counts = []
    map_tiles = long_edit_join.map_tiles

    def count_tasks(*args, **kwargs):
        matches_df = map_tiles(*args, **kwargs)
        task_counts.append(matches_df.rdd.getNumPartitions())
        return matches_df

    monkeypatch.setattr(long_edit_join, "map_tiles", count_tasks)
    line = random_text(random.Random(10), 60)
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(3 * n_cores)}):
        result = dedup_lines(
            create_documents_df(spark, [(1, line), (2, f"{line} again")])
        )
        assert_same_rows(collect_rows(result, "doc_id", "text"), [(1, line), (2, "")])
    assert task_counts == [n_cores]


def test_preserves_whitespace_lines_and_deduplicates_other_invisible_lines(spark):
    # Synthetic single-character lines.
    whitespace = [
        chr(codepoint)
        for codepoint in range(0x3001)
        if chr(codepoint).isspace() and chr(codepoint) != "\n"
    ]
    text = "\n".join([*whitespace, "\0", "\u180e", "\u200b", "\ufeff"])
    result = dedup_lines(create_documents_df(spark, [(1, text), (2, text)]))
    assert_same_rows(
        collect_rows(result, "doc_id", "text", "n_exact"),
        [(1, text, 0), (2, "\n".join(whitespace), 4)],
    )


@pytest.mark.parametrize("buckets", [1, 127, 128, 300])
def test_near_duplicates_share_a_leader_for_any_script_and_bucket_count(buckets):
    rng = random.Random(11)
    detector = SharedSegmentDetector(EditTolerance(2, 5), 76, buckets)
    # Synthetic strings, plus near duplicates with the maximum allowed number of typos.
    texts = [
        "".join(rng.choices(alphabet, k=400))
        for alphabet in [ascii_lowercase] * 100 + ["aéßжя漢字😀"] * 100
    ]
    texts += [
        "".join("€" if i % 20 == n % 20 else c for i, c in enumerate(texts[n]))
        for n in range(0, 200, 5)
    ]
    lines = pa.table(
        {"line": range(240), "text": texts, "length": [400] * 240, "band": [2] * 240}
    )
    reports = detector.report(0, lines)
    candidates = detector.with_leaders(
        lines,
        pa.concat_tables(detector.tally(reports.slice(n, 1)) for n in range(buckets)),
    )
    leaders = {row["line"]: set(row["leaders"]) for row in candidates.to_pylist()}
    assert all(leaders[5 * n] & leaders[200 + n] for n in range(40))
    assert len(leaders) == 80
