"""Recoding of spelled-out US state and territory names to postal codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 50 states, the District of Columbia and six territories, with their postal codes.
STATE_CODES = {
    "Alabama": "AL", "Alaska": "AK", "Arizona": "AZ", "Arkansas": "AR", "California": "CA",
    "Colorado": "CO", "Connecticut": "CT", "Delaware": "DE", "Florida": "FL", "Georgia": "GA",
    "Hawaii": "HI", "Idaho": "ID", "Illinois": "IL", "Indiana": "IN", "Iowa": "IA",
    "Kansas": "KS", "Kentucky": "KY", "Louisiana": "LA", "Maine": "ME", "Maryland": "MD",
    "Massachusetts": "MA", "Michigan": "MI", "Minnesota": "MN", "Mississippi": "MS", "Missouri": "MO",
    "Montana": "MT", "Nebraska": "NE", "Nevada": "NV", "New Hampshire": "NH", "New Jersey": "NJ",
    "New Mexico": "NM", "New York": "NY", "North Carolina": "NC", "North Dakota": "ND", "Ohio": "OH",
    "Oklahoma": "OK", "Oregon": "OR", "Pennsylvania": "PA", "Rhode Island": "RI", "South Carolina": "SC",
    "South Dakota": "SD", "Tennessee": "TN", "Texas": "TX", "Utah": "UT", "Vermont": "VT",
    "Virginia": "VA", "Washington": "WA", "West Virginia": "WV", "Wisconsin": "WI", "Wyoming": "WY",
    "District of Columbia": "DC",
    "American Samoa": "AS", "Guam": "GU", "Northern Mariana Islands": "MP", "Puerto Rico": "PR",
    "Virgin Islands": "VI", "United States Minor Outlying Islands": "UM",
}


def _lookup() -> Column:
    pairs = []
    for name, code in STATE_CODES.items():
        pairs += [F.lit(name.lower()), F.lit(code)]
    return F.create_map(*pairs)


def state_code(c: Column) -> Column:
    """Postal code for a spelled-out name (trimmed, case-insensitive); null when unknown."""
    return F.try_element_at(_lookup(), F.lower(F.trim(c)))
