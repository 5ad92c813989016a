"""Document fingerprints: Merkle trees over the sections and paragraphs of a text.

A blank line ends a section, a line break a paragraph.  A paragraph's node is the hash of its text, a
section's the hash of its paragraphs' nodes, and the root that of the sections'.  Equal roots mean equal
texts; where roots differ, the branches that differ tell which paragraphs were edited.  Below a paragraph
lie short codes of its sentences, in pieces of up to ``PIECE`` characters, which tell how much of a text
stayed the same.

A fingerprint is one string: the root, then ``s``, ``p`` or ``-`` and a short hash for each section,
paragraph and piece, in text order.  Texts of up to ``SHORT`` characters also have ``.`` codes of pieces
of a few characters, as an edit of a short text may touch every sentence.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

PIECE = 120
FINE_PIECE = 8
SHORT = 240
_CODE = 6  # hexadecimal digits
_ROOT = 64


def _hash(value: Column) -> Column:
    return F.sha2(value.cast("binary"), 256)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _coded(pieces: Column, mark: str) -> Column:
    return F.array_join(F.transform(pieces, lambda piece: F.concat(F.lit(mark), F.substring(_hash(piece), 1, _CODE))), "")


def _pieces(text: Column, length: int) -> Column:
    """All of a text in pieces that end with a sentence, or after ``length`` characters."""
    return F.regexp_extract_all(text, F.lit(rf"[^.!?\n]{{1,{length}}}+[.!?\n]*+|[.!?\n]++"), F.lit(0))


def _branch(children: Column, mark: str) -> Column:
    """A node over ``children (node, codes)``: their joint hash, and its code before theirs."""
    def joined(nodes: Column) -> Column:
        return _with(_hash(F.array_join(F.transform(nodes, lambda node: node["node"]), "")), lambda own: F.struct(
            own.alias("node"), F.concat(F.lit(mark), F.substring(own, 1, _CODE),
                                        F.array_join(F.transform(nodes, lambda node: node["codes"]), "")).alias("codes")))

    return _with(children, joined)


def _paragraph(text: Column) -> Column:
    return _with(_hash(text), lambda own: F.struct(
        own.alias("node"), F.concat(F.lit("p"), F.substring(own, 1, _CODE), _coded(_pieces(text, PIECE), "-")).alias("codes")))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; null counts as empty, and equal texts have equal fingerprints."""
    def of(whole: Column) -> Column:
        sections = F.transform(F.split(whole, r"(?<=\n\n)"), lambda section: _branch(
            F.transform(F.split(section, r"(?<=\n)"), _paragraph), "s"))
        fine = F.when(F.length(whole) <= SHORT, _coded(_pieces(whole, FINE_PIECE), ".")).otherwise("")
        return _with(sections, lambda nodes: F.concat(
            _hash(F.array_join(F.transform(nodes, lambda node: node["node"]), "")),
            F.array_join(F.transform(nodes, lambda node: node["codes"]), ""), fine))

    return _with(F.coalesce(text, F.lit("")), of)


def _codes(of: Column, mark: str) -> Column:
    return F.regexp_extract_all(F.substr(of, F.lit(_ROOT + 1)), F.lit(rf"{mark}([0-9a-f]+)"), F.lit(1))


def _shared(one: Column, other: Column) -> Column:
    """Twice the codes that two lists share, by the codes of both, each distinct code once."""
    return _with(F.array_distinct(one), lambda a: _with(F.array_distinct(other), lambda b: F.coalesce(
        F.try_divide(2.0 * F.size(F.array_intersect(a, b)), F.size(a) + F.size(b)), F.lit(0.0))))


def likeness(one: Column, other: Column) -> Column:
    """How much of two texts is the same, from 0 to 1, by their fingerprints; 1 only for equal texts."""
    fine = one.contains(".") & other.contains(".")
    shared = F.when(fine, _shared(_codes(one, r"\."), _codes(other, r"\."))).otherwise(
        _shared(_codes(one, "-"), _codes(other, "-")))
    return F.when(F.substring(one, 1, _ROOT) == F.substring(other, 1, _ROOT), 1.0).otherwise(F.least(shared, F.lit(0.999)))


def edited_paragraphs(before: Column, after: Column) -> Column:
    """Numbers, from 1, of the paragraphs of ``after`` that ``before`` does not have.

    Sections that both have are passed over whole.
    """
    def changed(new: Column) -> Column:
        return F.transform(F.filter(F.transform(_codes(after, "p"), lambda code, n: F.struct(code.alias("code"), (n + 1).alias("n"))),
                                    lambda paragraph: F.array_contains(new, paragraph["code"])), lambda paragraph: paragraph["n"])

    return _with(F.array_except(_codes(after, "p"), _codes(before, "p")), changed)
