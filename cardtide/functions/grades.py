"""Grade keys such as ``psa10`` and ``bgs95``: a grading company followed by a score."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardtide.functions import ColumnOrName, as_column

# The grades that trade often enough to buy for resale.
RESALE_GRADES = ("psa9", "psa10", "cgc10")

_COMPANY_AND_SCORE_PATTERN = r"\A([a-z]+)([0-9]+)"


def normalized_grade_sql(key: str) -> str:
    """Return SQL that normalizes a grade key: ``PSA_9`` to ``psa9``, ``cgc9.5`` to ``cgc95``."""
    return f"translate(lower({key}), '._', '')"


def company(grade: ColumnOrName) -> Column:
    """Extract the grading company in uppercase. A key without a score is returned in full."""
    grade = as_column(grade)
    prefix = F.regexp_extract(grade, _COMPANY_AND_SCORE_PATTERN, 1)
    return (
        F.when(grade == "ungraded", "Ungraded")
        .when(prefix != "", F.upper(prefix))
        .otherwise(F.upper(grade))
    )


def score(grade: ColumnOrName) -> Column:
    """Extract the score as text, or ``-`` if there is none.

    Two digits other than 10 denote a half grade: 95 becomes ``9.5``.
    """
    digits = F.regexp_extract(grade, _COMPANY_AND_SCORE_PATTERN, 2)
    formatted = F.regexp_replace(digits, r"\A(?!10)([0-9])([0-9])\z", "$1.$2")
    return F.when(digits == "", "-").otherwise(formatted)


def grade_label(grade: ColumnOrName) -> Column:
    """Format the company and score for reports, e.g. ``PSA 10`` or ``BGS 9.5``."""
    return F.concat_ws(" ", company(grade), score(grade))


def grades_in_title(title_tokens: ColumnOrName, grades: Sequence[str]) -> Column:
    """Return the ``grades`` found in a tokenized title, as either ``psa10`` or ``psa``, ``10``."""
    pattern = "|".join(
        re.sub(_COMPANY_AND_SCORE_PATTERN, r"\1 ?\2", grade) for grade in grades
    )
    matches = F.regexp_extract_all(
        F.array_join(title_tokens, " "), F.lit(f"(?<![^ ])(?:{pattern})(?![^ ])"), 0
    )
    return F.array_distinct(
        F.transform(matches, lambda match: F.replace(match, F.lit(" ")))
    )
