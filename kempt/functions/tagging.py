"""Rule-based tagging of free text.

A rule is ``(label, [pattern, ...])``.  A pattern hits when it occurs in the text, ignoring
case, with no letter, digit or underscore directly before or after it; this is a Unicode-aware
whole-word test.  ``tag_all`` returns every label that hits, in rule order, joined by ``", "``
(NULL when none hits); ``first_match`` returns the label of the first rule that hits.

``tag_all`` scans each text once: one ``regexp_extract_all`` over the alternation of every
pattern, after which each label is decided on the few extracted matches only.  This replaces
one full regex scan per term with one scan per rule set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rules = Sequence[tuple[str, Sequence[str]]]

WORD_CHAR = r"[\p{L}\p{N}_]"
FLAGS = "(?iU)"


def literal(term: str) -> str:
    """A regex matching ``term`` literally (spaces included)."""
    return r"\Q" + term + r"\E"


def whole_word(patterns: Sequence[str]) -> str:
    """One regex that hits when any of ``patterns`` stands as a whole word."""
    return f"{FLAGS}(?<!{WORD_CHAR})(?:{'|'.join(patterns)})(?!{WORD_CHAR})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _fold(c: Column) -> Column:
    """Case-fold for comparing case-insensitive matches (``lower(upper(x))`` also folds ``ſ``, ``K``;
    ``İ`` would become two characters)."""
    return F.lower(F.upper(F.translate(c, "İ", "i")))


def _is_literal(pattern: str) -> bool:
    return pattern.startswith(r"\Q") and pattern.endswith(r"\E") and r"\E" not in pattern[2:-2]


def rule_hits(text: Column | str, rules: Rules) -> Column:
    """Every whole-word match of any rule's pattern in ``text``, in text order (one scan)."""
    # Longer alternatives first, so a term is never shadowed by a shorter prefix of it.
    everything = sorted({p for _, pats in rules for p in pats}, key=len, reverse=True)
    return F.regexp_extract_all(_col(text), F.lit(whole_word(everything)), 0)


def labels_from_hits(hits: Column | str, rules: Rules) -> Column:
    """The ``", "``-joined labels, in rule order, of the rules that produced some of ``hits``."""
    hits = _col(hits)
    if all(_is_literal(p) for _, pats in rules for p in pats):
        # Literal vocabularies: map each case-folded hit to the index of its rule, then keep
        # the distinct indices in rule order.
        index = {}
        for i, (_, pats) in enumerate(rules):
            for p in pats:
                index.setdefault(p[2:-2].lower(), i + 1)
        lookup = F.create_map(*[x for k, v in index.items() for x in (F.lit(k), F.lit(v))])
        labels = F.array(*[F.lit(label) for label, _ in rules])
        found = F.array_sort(F.array_distinct(F.transform(hits, lambda m: F.element_at(lookup, _fold(m)))))
        found = F.filter(found, lambda i: i.isNotNull())
        joined = F.array_join(F.transform(found, lambda i: F.element_at(labels, i)), ", ")
    else:
        # Pattern vocabularies: each label is one regex test on the few matches, joined with a
        # separator that cannot occur in a match.
        found = F.array_join(hits, "\u0001")
        per_label = [
            F.when(found.rlike(f"{FLAGS}(?:^|\\x01)(?:{'|'.join(pats)})(?:\\x01|\\z)"), F.lit(label)) for label, pats in rules
        ]
        joined = F.array_join(F.array_compact(F.array(*per_label)), ", ")
    # A NULL text gives NULL hits and so a NULL result; no hit gives NULL, not "".
    return F.nullif(joined, F.lit(""))


def tag_all(text: Column | str, rules: Rules) -> Column:
    """Labels of every rule with a whole-word hit in ``text``, in rule order, joined by ``", "``."""
    return labels_from_hits(rule_hits(text, rules), rules)


def with_tags(df: DataFrame, text: str, outputs: dict[str, Rules]) -> DataFrame:
    """Add one ``tag_all`` column per entry of ``outputs``, scanning ``text`` once per rule set.

    The matches are projected first and the labels derived in a second projection, so each
    scan runs once per row however many labels read its matches.
    """
    tmp = {name: f"_hits_{i}" for i, name in enumerate(outputs)}
    staged = df.withColumns({tmp[name]: rule_hits(text, rules) for name, rules in outputs.items()})
    labelled = staged.withColumns({name: labels_from_hits(tmp[name], rules) for name, rules in outputs.items()})
    return labelled.drop(*tmp.values())


def tag_all_by_scan(text: Column | str, rules: Rules) -> Column:
    """Same result as ``tag_all`` with one regex test per rule; a simple reference form."""
    text = _col(text)
    labels = [F.when(text.rlike(whole_word(pats)), F.lit(label)) for label, pats in rules]
    joined = F.array_join(F.array_compact(F.array(*labels)), ", ")
    return F.when(text.isNotNull(), F.nullif(joined, F.lit("")))


def first_match(text: Column | str, rules: Rules) -> Column:
    """Label of the first rule with a whole-word hit in ``text``, else NULL."""
    text = _col(text)
    out = None
    for label, pats in rules:
        cond = text.rlike(whole_word(pats))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def literal_rules(labels_and_terms: Sequence[tuple[str, Sequence[str]]]) -> list[tuple[str, list[str]]]:
    """Rules whose patterns are the literal terms given."""
    return [(label, [literal(t) for t in terms]) for label, terms in labels_and_terms]

