from random import Random

import pytest

from tastewatch.llm import line_dedup
from tastewatch.llm.line_dedup import (
    ChunkSettings,
    chunks,
    drop_repeated_chunks,
    repeated_chunk_report,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    build_expected_rows,
)

RANDOM = Random(4)


def lines(n):
    return "\n".join(generate_text(RANDOM, 6) for _ in range(n))


PASSAGE, FOOTER = lines(60), lines(1)
SHIFTED_PASSAGE_TEXTS = [f"{lines(n)}\n{PASSAGE}\n{lines(3)}" for n in range(1, 7)]
UNIQUE_TEXTS = [
    lines(3_000),
    FOOTER,
    *(f"{lines(4)}\n{FOOTER}\n\n\n{lines(4)}\n" for _ in range(9)),
    PASSAGE.upper(),
]
ROWS = list(
    enumerate(
        [
            *SHIFTED_PASSAGE_TEXTS,
            *UNIQUE_TEXTS,
            FOOTER,
            SHIFTED_PASSAGE_TEXTS[0],
            "\n".join([lines(30)] * 3),
        ]
    )
)


def get_chunks_by_document(spark, rows, chunking):
    chunks_by_doc = {}
    for row in sorted(chunks(documents(spark, rows), chunking).collect()):
        chunks_by_doc.setdefault(row.id, []).append(row.chunk)
    return chunks_by_doc


def find_duplicate_runs_brute_force(rows, min_lines=2, max_lines=8):
    """Yield the expected report by comparing all runs of min_lines to max_lines lines, which also cover longer runs."""
    seen = set()
    for doc_id, text in rows:
        doc_lines, removed_indices = text.split("\n"), set()
        non_blank_indices = [n for n, line in enumerate(doc_lines) if line.strip()]
        stops = [*non_blank_indices[1:], len(doc_lines)]
        for first, start in enumerate(non_blank_indices):
            for last in range(
                first + min_lines - 1, min(first + max_lines, len(non_blank_indices))
            ):
                run = "\n".join(doc_lines[start : non_blank_indices[last] + 1]).rstrip(
                    "\r"
                )
                if run in seen:
                    removed_indices.update(range(start, stops[last]))
                seen.add(run)
        deduped_text = "\n".join(
            line for n, line in enumerate(doc_lines) if n not in removed_indices
        )
        yield doc_id, deduped_text, sum(
            n - 1 not in removed_indices for n in removed_indices
        ), len(text) - len(deduped_text)


@pytest.mark.parametrize(
    "chunking", [ChunkSettings(), ChunkSettings(min_lines=4)], ids=["short", "long"]
)
def test_chunks_reconstruct_text_and_are_shift_invariant(spark, chunking):
    chunk_lists = get_chunks_by_document(
        spark, enumerate(SHIFTED_PASSAGE_TEXTS), chunking
    ).values()
    assert [
        "\n".join(
            [*(chunk.split("\n")[0] for chunk in doc_chunks[:-1]), doc_chunks[-1]]
        )
        for doc_chunks in chunk_lists
    ] == SHIFTED_PASSAGE_TEXTS
    assert (
        min(chunk.count("\n") + 1 for doc_chunks in chunk_lists for chunk in doc_chunks)
        >= chunking.min_lines
    )
    shared_chunks = set.intersection(*map(set, chunk_lists))
    assert {line for chunk in shared_chunks for line in chunk.split("\n")} == set(
        PASSAGE.split("\n")
    )


def test_fully_removes_short_duplicate_passages_regardless_of_context(spark):
    cases = []
    for passage in map(lines, range(2, 7)):
        original, (a, b, c, d, e, f) = f"{lines(2)}\n{passage}\n{lines(2)}", map(
            lines, (1, 2, 3, 1, 2, 3)
        )
        cases += [
            (original, original),
            (f"{a}\n{passage}\n{b}", f"{a}\n{b}"),
            (f"{passage}\n{c}", c),
        ]
        cases += [(f"{d}\n{passage}", d), (f"{e}\n\n{passage}\n \n{f}", f"{e}\n\n{f}")]
    input_texts, expected_texts = zip(*cases)
    assert_same_rows(
        drop_repeated_chunks(documents(spark, enumerate(input_texts))),
        build_expected_rows(enumerate(expected_texts)),
    )


@pytest.mark.parametrize("min_lines", [2, 3])
def test_overlapping_duplicates_and_blank_lines_match_brute_force(spark, min_lines):
    rng, line_pool = Random(5), lines(7).split("\n")
    separators = ["\n"] * 6 + ["\n\n", "\n \n", "\r\n"]

    def generate_document():
        body = "".join(
            rng.choice(line_pool) + rng.choice(separators)
            for _ in range(rng.randint(0, 12))
        )
        return rng.choice(["", "", "\n", " \n\n"]) + body + rng.choice(["", *line_pool])

    rows = list(enumerate(generate_document() for _ in range(150)))
    report = repeated_chunk_report(
        documents(spark, rows), ChunkSettings(min_lines=min_lines)
    )
    assert_same_rows(report, find_duplicate_runs_brute_force(rows, min_lines))


def test_keeps_only_first_occurrence_of_each_chunk(spark, assert_native):
    expected = list(find_duplicate_runs_brute_force(ROWS))
    assert_same_rows(repeated_chunk_report(documents(spark, ROWS)), expected)
    assert_native()

    deduped_texts = [row[1] for row in expected]
    assert deduped_texts[0] == SHIFTED_PASSAGE_TEXTS[0] and all(
        len(text) < len(PASSAGE) / 2 for text in deduped_texts[1:6]
    )
    assert deduped_texts[6:-1] == [*UNIQUE_TEXTS, FOOTER, ""]
    assert len(deduped_texts[-1]) < 0.6 * len(ROWS[-1][1])


def test_resolves_hash_collisions_by_comparing_bytes(spark, monkeypatch):
    def mark_all_as_candidates(docs, chunking):
        return line_dedup._collect_starts_by_document(chunks(docs, chunking))

    monkeypatch.setattr(line_dedup, "_suspect_starts", mark_all_as_candidates)
    rows = list(enumerate(["a\nb", "a\nB", "a \nb", "a\nb"]))
    assert_same_rows(
        drop_repeated_chunks(documents(spark, rows)), build_expected_rows(rows[:3])
    )


def test_preserves_edge_case_rows_and_deduplicates_many_copies(spark, slice_rows):
    slice_rows(20)
    edge_cases = make_edge_case_documents()
    duplicates = [(n, PASSAGE) for n in range(200)]
    expected = [
        duplicates[0],
        *(row for row in edge_cases if row[0] is not None or row[1] is None),
    ]
    assert_same_rows(
        drop_repeated_chunks(documents(spark, edge_cases + duplicates)),
        build_expected_rows(expected),
    )


def test_removes_duplicate_including_leading_blank_lines(spark):
    rows = [(n, f" \n\n{PASSAGE}") for n in range(2)]
    assert_same_rows(
        drop_repeated_chunks(documents(spark, rows)), build_expected_rows(rows[:1])
    )


def test_empty_input_returns_empty_result(spark):
    assert repeated_chunk_report(documents(spark, [])).isEmpty()
