"""Batch status codes. Rejected lines carry the code of their rejection reason."""

from enum import IntEnum


class Status(IntEnum):
    PENDING = 0
    VALIDATED = 2
    UNMAPPED = 10
    BACKDATED = 20
    DRAFT_DIFFERS = 30
    TWO_PRICES = 40
    NO_DRAFT = 50
    NO_CARD = 60
    PUBLISHED = 100


# A batch's final status is the first of these that applies. A batch refused by a strict load stays
# VALIDATED, which takes precedence over all catalog checks.
STATUS_PRECEDENCE = [
    Status.UNMAPPED,
    Status.TWO_PRICES,
    Status.VALIDATED,
    Status.DRAFT_DIFFERS,
    Status.BACKDATED,
    Status.NO_CARD,
    Status.NO_DRAFT,
    Status.PUBLISHED,
]

REJECTION_REASONS = {
    Status.UNMAPPED: "A line has no mapping.",
    Status.BACKDATED: "A card already has a version with a later date.",
    Status.DRAFT_DIFFERS: "A draft would still differ from the requested prices.",
    Status.TWO_PRICES: "One target or address is given two prices.",
    Status.NO_DRAFT: "A card has no draft, or the batch has no effective time.",
    Status.NO_CARD: "The batch reaches no card.",
}
AMBIGUITY_REASON = "A package, service or usage code stands for several ids."

WAITING_STATUSES = [Status.PENDING, Status.VALIDATED]
REJECTED_STATUSES = list(REJECTION_REASONS)
