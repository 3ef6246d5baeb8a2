"""Domain rules of the dispatch feed, kept as data.

Every text rule the normalizer applies lives in one frozen ``Rules`` value, so a
caller can swap a dictionary entry or keyword list without touching the
transforms. The defaults below are the rules the curated incident table is
defined by.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

# Unit prefixes used by the dispatch centres and what each prefix names.
UNIT_DESCRIPTIONS: dict[str, str] = {
    "B": "Carro Bomba",
    "Q": "Escalera Mecanica",
    "BR": "Brigada de Rescate",
    "RX": "Unidad de Rescate",
    "H": "HazMat",
    "Z": "Unidad de Mando",
    "M": "Motobomba",
    "A": "Ambulancia",
    "U": "Unidad Logistica",
    "BX": "Carro Bomba BX",
    "AP": "Autopluma",
    "UR": "Unidad Rescate UR",
    "RB": "Rescate/Bomba",
    "BT": "Bomba/Tanque",
    "CJ": "Comando/Jefatura",
    "QR": "Respuesta Rapida",
    "R": "Rescate",
    "K": "Codigo Local K",
    "X": "Codigo Local X",
    "MX": "Motobomba MX",
    "BM": "Bomba Movil",
    "RH": "Rehidratacion",
    "S": "Soporte",
}

# Incident labels in priority order, each with the upper-case substrings that select it.
INCIDENT_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Fuga de gas", ("FUGA DE GAS",)),
    ("Materiales peligrosos", ("HAZMAT", "PELIGRO")),
    ("Derrumbe / Colapso", ("DERRUMBE", "COLAPSO")),
    ("Emergencia tecnica", ("EMERGENCIA TECNICA",)),
    ("Rescate / Atencion medica", ("RESCATE", "ATENCION MEDICA")),
    ("Incendio vehicular", ("VEHICUL",)),
    ("Incendio forestal", ("FORESTAL", "PASTIZAL", "MATORRAL")),
    ("Incendio estructural", ("ESTRUCTURAL", "CASA", "VIVIENDA", "DEPARTAMENTO")),
    ("Incendio", ("INCENDIO",)),
)

# Label given when no keyword rule matches, and the one curation uses when no type exists.
DEFAULT_LABEL = "Incidente"
UNCLASSIFIED_LABEL = "No clasificado"

# Incident words blanked out of the location text.
LOCATION_NOISE_WORDS: tuple[str, ...] = ("INCENDIO", "EMERGENCIA", "FORESTAL", "ESTRUCTURAL", "RESCATE")

# Radio codes such as 10-0-1 or 10-4, removed from the location text.
RADIO_CODE_PATTERN = r"(?i)10[- ]?[0-9]+(?:[- ]?[0-9]+)?"

LOCATION_SUFFIX = ", Chile"
LOCAL_TIME_ZONE = "America/Santiago"

# Characters Java's \s matches; NBSP is deliberately not among them.
ASCII_SPACE_CLASS = r"[ \t\n\x0B\f\r]"
# Letters, decimal digits and underscore: what counts as a word character at a word boundary.
WORD_CHAR_CLASS = r"[\p{L}\p{Nd}_]"


@dataclass(frozen=True)
class Rules:
    """Everything the normalizer needs to turn dispatch text into incident fields."""

    units: dict[str, str] = field(default_factory=lambda: dict(UNIT_DESCRIPTIONS))
    incident_rules: tuple[tuple[str, tuple[str, ...]], ...] = INCIDENT_RULES
    default_label: str = DEFAULT_LABEL
    noise_words: tuple[str, ...] = LOCATION_NOISE_WORDS
    radio_code_pattern: str = RADIO_CODE_PATTERN
    location_suffix: str = LOCATION_SUFFIX
    time_zone: str = LOCAL_TIME_ZONE
    hyphenate_units: bool = True

    @property
    def prefix_alternation(self) -> str:
        """Unit prefixes as one regex alternation, longest first."""
        keys = sorted(self.units, key=lambda k: (-len(k), k))
        return "|".join(re.escape(k) for k in keys)

    @property
    def unit_pattern(self) -> str:
        """Whole-string test for a unit code: a known prefix, an optional '-', 1 to 3 digits."""
        return rf"(?i)^({self.prefix_alternation})-?[0-9]{{1,3}}$"

    @property
    def labels(self) -> tuple[str, ...]:
        """Every label the rules can produce, default last."""
        return tuple(label for label, _ in self.incident_rules) + (self.default_label,)


DEFAULT_RULES = Rules()
