"""Default parameters of the jobs. Each is overridable per call."""

from __future__ import annotations

from datetime import datetime, timezone

# The domestic airport set (IATA codes) that is scored.
DOMESTIC_AIRPORTS = [
    "ABB", "ABV", "AKR", "BCU", "BNI", "CBQ", "DKA", "ENU", "GMO", "IBA", "ILR", "JOS", "KAD",
    "KAN", "LOS", "MDI", "MIU", "MXJ", "PHC", "PHG", "QOW", "QRW", "QUO", "SKO", "YOL", "ZAR",
]

# Airline names excluded from analysis, matched exactly.
EXCLUDED_AIRLINES = ["PRIVATE OWNER", "ANAP JETS"]

# Popularity rank of cities offered to travellers, 1 to 13; other cities rank 100.
CITY_RANK = [
    "Lagos", "Abuja", "Port Harcourt", "Kano", "Enugu", "Owerri", "Benin", "Uyo", "Asaba",
    "Ibadan", "Yola", "Calabar", "Kaduna",
]
OTHER_CITY_RANK = 100

# Chronological split: fit on departures before this instant, evaluate on the rest.
TRAIN_CUTOFF = datetime(2025, 10, 1, tzinfo=timezone.utc)

# Smoothing strength of the shrunk airline-route delay mean.
SMOOTHING_K = 19

# Delay thresholds (minutes) of the two model stages.
DELAYED_MINUTES = 15
SEVERE_MINUTES = 30
