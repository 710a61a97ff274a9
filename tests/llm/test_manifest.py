"""Merkle manifests against a plain version that builds every level in one list."""

from hashlib import sha256

from pyspark.sql import functions as F

from labelflow.llm.manifest import row_digest, verify_rows


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The last node of a tree, and each leaf's siblings per level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            first = i // 8 * 8
            path.append(("".join(nodes[first:i]), "".join(nodes[i + 1:first + 8])))
        nodes = [_hash("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
        at = [i // 8 for i in at]
    return nodes[0], paths


def _expected(rows: list[tuple]) -> tuple[str, list[tuple]]:
    groups = {}
    for group, doc_id, leaf, received in rows:
        groups.setdefault(("" if group is None else "=" + group).encode(), []).append(
            (doc_id is not None, doc_id or 0, leaf, received))
    names = sorted(groups)
    trees = [_plain_tree([leaf for _, _, leaf, _ in sorted(groups[n])]) for n in names]
    root, tops = _plain_tree([top for top, _ in trees])
    result = []
    for name, (subroot, paths), top in zip(names, trees, tops):
        for (known, doc_id, leaf, received), path in zip(sorted(groups[name]), paths):
            folded = received
            for left, right in path + top:
                folded = _hash(left + folded + right)
            proof = _hash("".join(left + right for left, right in path + top))
            result.append((doc_id if known else None, leaf, subroot, proof, folded))
    return root, result


def _check(spark, rows: list[tuple]) -> None:
    found = verify_rows(spark, spark.createDataFrame(
        rows, "group string, doc_id long, leaf string, received string")).collect()
    root, expected = _expected(rows)
    assert {r.root for r in found} == {root}
    assert all(r.verified == (r.folded_root == root) for r in found)
    assert sorted(map(repr, expected)) == sorted(
        repr((r.doc_id, r.leaf, r.subroot, r.proof_sha256, r.folded_root)) for r in found)


def test_manifest_of_uneven_groups(spark):
    sizes = {"big": 33_000, "én": 4_097, "en": 4_096, "z": 65, "one": 1, None: 9}
    rows = [(group, i * 7919 % 100_003 - 50_000, _hash(f"{group}{i}"), _hash(f"{group}{i + (i % 5 == 0)}"))
            for group, size in sizes.items() for i in range(size)]
    _check(spark, rows)


def test_manifest_of_odd_ids_and_many_groups(spark):
    ends = [-1 << 63, (1 << 63) - 1, -1, 0, 63, 64, None, None, None]
    rows = [("a", i, _hash(str(n)), _hash(str(n))) for n, i in enumerate(ends)]
    rows += [("b", 5, _hash(str(n % 3)), _hash(str(n % 3))) for n in range(100)]
    rows += [(f"group {n}", n, _hash(str(n)), _hash(str(n))) for n in range(70)]
    _check(spark, rows)


def test_one_row_and_no_row(spark):
    _check(spark, [(None, 3, _hash("a"), _hash("a"))])
    none = spark.createDataFrame([], "group string, doc_id long, leaf string, received string")
    assert verify_rows(spark, none).count() == 0


def test_row_digest(spark):
    row = spark.createDataFrame([(12, None, "é")], "a long, b string, c string")
    found = row.select(row_digest(*map(F.col, "abc"))).first()[0]
    assert found == _hash("2:12-2:é")
