"""Test the manifest against a pure-Python reference Merkle tree built level by level."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.comparing import assert_rows
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tripline.llm.manifest import Manifest, MerkleTreeShape, compute_root_from_proof
from tripline.operators.frames import create_local_df
from tripline.session import new_scratch_dir

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha256(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_tree(nodes, arity):
    """Return the root hash and each node's inclusion proof: its left and right siblings at every level."""
    proofs, indices = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, idx in zip(proofs, indices):
            start = idx - idx % arity
            proof.append(
                ("".join(nodes[start:idx]), "".join(nodes[idx + 1 : start + arity]))
            )
        nodes = [
            sha256(*nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ]
        indices = [idx // arity for idx in indices]
    return nodes[0], proofs


def reference_manifest(rows, arity=3):
    """Return (row, leaf, subroot, root, proof) for each row, in manifest order."""
    sources = sorted(
        {row[1] for row in rows},
        key=lambda source: (source is not None, (source or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, plain_leaf(row))
    )
    groups = [[row for row in sorted_rows if row[1] == source] for source in sources]
    trees = [
        reference_merkle_tree(list(map(plain_leaf, group)), arity) for group in groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], arity
    )
    return [
        (row, plain_leaf(row), subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, trees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def make_corpus_rows(source_sizes):
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    return [
        (n * 37 % 1009 - 500, source, "aa", n, generate_text(n, 4))
        for n, source in enumerate(sources)
    ]


def make_documents_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, SCHEMA).repartition(3).withColumn("leaf", lit(0))
    )


EDGE_CASE_ROWS = [
    (doc_id, source, lang, text and len(text) or None, text)
    for doc_id, text, lang, source in make_edge_case_rows()
]


@pytest.mark.parametrize(
    ("shape", "rows"),
    [
        (
            MerkleTreeShape(),
            make_corpus_rows(
                {"hot": 244, "full": 81, "over": 82, "lone": 1, "": 2, None: 4}
            )
            + EDGE_CASE_ROWS,
        ),
        (
            MerkleTreeShape(3, 1),
            make_corpus_rows({f"source {size}": size for size in range(1, 11)}),
        ),
        (MerkleTreeShape(2, 3), make_corpus_rows({"only": 17})),
        (MerkleTreeShape(), make_corpus_rows({"only": 1})),
    ],
)
def test_roots_and_proofs_match_reference_tree(spark, shape, rows):
    manifest = Manifest.write(
        make_documents_df(spark, rows), new_scratch_dir(spark), shape=shape
    )
    expected = reference_manifest(rows, shape.arity)
    actual = (
        manifest.proofs()
        .withColumn("folded", compute_root_from_proof("leaf", "proof"))
        .collect()
    )
    assert sorted(
        (row.leaf, row.subroot, row.root, list(map(tuple, row.proof))) for row in actual
    ) == sorted(entry[1:] for entry in expected)
    assert {row.folded for row in actual} == {manifest.root} == {expected[0][3]}


@pytest.fixture(scope="module")
def stored(spark):
    manifest_dir = new_scratch_dir(spark)
    rows = make_corpus_rows({"web": 30, "books": 5}) + EDGE_CASE_ROWS
    Manifest.write(make_documents_df(spark, rows), manifest_dir)
    return Manifest(spark, manifest_dir), rows


def test_verifies_all_rows_including_null_and_duplicate_ids(spark, stored):
    manifest, rows = stored
    assert_rows(
        manifest.verify(make_documents_df(spark, rows)).select("doc_id", "verified"),
        [(row[0], True) for row in rows],
    )


def test_only_changed_rows_fail_and_originals_are_reported_missing(spark, stored):
    manifest, rows = stored
    first, second, third = rows[:3]
    modified_rows = [
        (*first[:4], first[4] + " "),
        (second[0], "books", *second[2:]),
        (*third[:2], None, *third[3:]),
    ]
    unlisted_row = (10_000, "web", "aa", 1, "x")
    input_df = make_documents_df(spark, [*modified_rows, unlisted_row, *rows[3:]])
    failed_df = manifest.verify(input_df).where("NOT verified").select("doc_id", "leaf")
    assert_rows(
        failed_df, [*((row[0], plain_leaf(row)) for row in rows[:3]), (10_000, None)]
    )
    assert_rows(manifest.missing_from(input_df), [row[:2] for row in rows[:3]])


def test_subroots_are_listed_by_source(stored):
    manifest, rows = stored
    subroots = {row[1]: subroot for row, _, subroot, _, _ in reference_manifest(rows)}
    expected = [
        (source, sum(row[1] == source for row in rows), subroot)
        for source, subroot in subroots.items()
    ]
    assert_rows(manifest.subroots(), expected)


def test_forged_leaves_and_blocks_fail_verification_against_published_root(
    spark, stored
):
    manifest, rows = stored
    forged_df = make_documents_df(spark, [(*rows[0][:4], "forged")])
    forged_dir = new_scratch_dir(spark)
    tampered_dir = new_scratch_dir(spark)
    Manifest.write(forged_df, forged_dir)
    for table in ("leaves", "blocks"):
        spark.read.parquet(f"{forged_dir}/{table}").write.parquet(
            f"{tampered_dir}/{table}"
        )
    spark.read.parquet(f"{forged_dir}/summary").withColumn(
        "root", lit(manifest.root)
    ).write.parquet(f"{tampered_dir}/summary")
    assert_rows(
        Manifest(spark, tampered_dir)
        .verify(forged_df)
        .selectExpr("folded_root = root", "verified"),
        [(True, False)],
    )


def test_changes_since_matches_row_level_diff(spark, stored):
    old_manifest, old_rows = stored
    new_rows = [
        (*old_rows[0][:4], "edited"),
        (old_rows[1][0], None, *old_rows[1][2:]),
        old_rows[3],
        *old_rows[3:],
        (None, "fresh", None, None, None),
    ]

    def count_rows_for_key(rows, key):
        return Counter(row for row in rows if row[:2] == key)

    versions = {
        row[:2]: (
            count_rows_for_key(old_rows, row[:2]),
            count_rows_for_key(new_rows, row[:2]),
        )
        for row in old_rows + new_rows
    }
    expected = [
        (
            source,
            doc_id,
            "changed" if before and after else "added" if after else "removed",
        )
        for (doc_id, source), (before, after) in versions.items()
        if before != after
    ]
    assert len(expected) == 6
    assert_rows(
        Manifest.write(
            make_documents_df(spark, new_rows), new_scratch_dir(spark)
        ).changes_since(old_manifest),
        expected,
    )
    assert old_manifest.changes_since(old_manifest).collect() == []


def test_changes_since_rejects_mismatched_fields(spark, stored):
    with pytest.raises(ValueError, match="cannot be compared"):
        Manifest.write(
            make_documents_df(spark, []), new_scratch_dir(spark), fields=["text"]
        ).changes_since(stored[0])


def test_empty_manifest_has_no_root_and_verifies_no_rows(spark):
    manifest = Manifest.write(make_documents_df(spark, []), new_scratch_dir(spark))
    assert manifest.root is None and manifest.proofs().collect() == []
    assert_rows(
        manifest.verify(make_documents_df(spark, EDGE_CASE_ROWS[:1])).select(
            "doc_id", "verified"
        ),
        [(900, False)],
    )


def test_rejects_arity_below_two():
    with pytest.raises(ValueError, match="at least 2"):
        MerkleTreeShape(arity=1)
