"""Code lists and default parameters of the case system and the survey.

Every rule of the cohort takes its codes as arguments; these are the values the
defence office's case system uses, gathered in one place.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Cells that the case system writes for "unknown": empty, one space, zero date.
NULL_TOKENS: tuple[str, ...] = ("", " ", "00000000")

# Disposition actions that mean the case left the office (transfer codes).
TRANSFER_CODES: tuple[str, ...] = (
    "ADBR", "ADBX", "ADQU", "ADRI", "ADSA", "AFC", "C/I", "EXH",
    "INEL", "PROS", "R18B", "RELC", "RHOM", "RLAS", "RNDS", "RPC",
)

# Disposition actions for a mental-health outcome (730 exam, not guilty by insanity).
MENTAL_HEALTH_CODES: tuple[str, ...] = ("730", "NGMD")

# Event purposes that are court appearances.
APPEARANCE_PURPOSES: tuple[str, ...] = ("NCD", "ARR", "TRIL", "OPEN", "RW", "DISP")

# Disposition actions for an adjournment in contemplation of dismissal.
ACD_CODES: tuple[str, ...] = ("ACD", "MACD", "FACD")

# Prefix of every dismissal action.
DISMISSAL_PREFIX = "DIS"

# Languages a survey can be mailed in; a person must need one of them (or none).
SURVEY_LANGUAGES: tuple[str, ...] = ("ENGLISH", "SPANISH")

# Interpreter value that stands for "no interpreter needed".
DEFAULT_LANGUAGE = "ENGLISH"

# Sentence types: incarceration, time served, conditional discharge.
INCARCERATION_TYPES: tuple[str, ...] = ("JAIL", "JAIL&PROB")
TIME_SERVED_TYPE = "JAIL T S"
CONDITIONAL_DISCHARGE_TYPE = "COND DISC"

# Coded results and event purposes used by the frame.
SOCIAL_WORK_CODE = "SW ASSIGNED"
INVESTIGATOR_PURPOSE = "INVR"

# Date formats of the exports, in the order they are tried.
DATE_FORMATS: tuple[str, ...] = ("yyyyMMdd", "M/d/yyyy", "yyyy-MM-dd")
ADDRESS_DATE_FORMATS: tuple[str, ...] = ("M/d/yyyy", "yyyyMMdd", "yyyy-MM-dd")
SENTENCE_DATE_FORMATS: tuple[str, ...] = ("yyyy-MM-dd", "yyyyMMdd", "M/d/yyyy")

# Reference date of the shipped export (taken just after 2019-06-30).
EXPORT_AS_OF = dt.date(2019, 7, 1)


@dataclass(frozen=True)
class EligibilityRules:
    """Parameters of the survey cohort: reference date, window and code lists."""

    as_of: dt.date = EXPORT_AS_OF
    months: int = 6
    adult_years: int = 18
    transfer_codes: tuple[str, ...] = TRANSFER_CODES
    mental_health_codes: tuple[str, ...] = MENTAL_HEALTH_CODES
    appearance_purposes: tuple[str, ...] = APPEARANCE_PURPOSES
    acd_codes: tuple[str, ...] = ACD_CODES
    languages: tuple[str, ...] = SURVEY_LANGUAGES
    default_language: str = DEFAULT_LANGUAGE

    def with_window(self, as_of: dt.date | None = None, months: int | None = None) -> "EligibilityRules":
        return EligibilityRules(
            as_of=as_of or self.as_of,
            months=self.months if months is None else months,
            adult_years=self.adult_years,
            transfer_codes=self.transfer_codes,
            mental_health_codes=self.mental_health_codes,
            appearance_purposes=self.appearance_purposes,
            acd_codes=self.acd_codes,
            languages=self.languages,
            default_language=self.default_language,
        )


DEFAULT_RULES = EligibilityRules()
# The planned survey uses a three-year window.
SURVEY_RULES = EligibilityRules(months=36)


@dataclass(frozen=True)
class SampleDesign:
    """Parameters of the stratified survey: total size, oversampling factors, rates."""

    total: int = 600
    female_factor: float = 2.0
    trial_factor: float = 2.0
    response_rates: dict = field(default_factory=dict)
