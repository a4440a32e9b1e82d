"""Possible outcomes of processing a message at a replica."""

# Determined before the message is matched to a target row.
MALFORMED = "malformed"
OWN = "own"
DUPLICATE = "duplicate"
INVALID = "invalid"

# Determined by the state of the target row.
INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
DELETE_NOOP = "delete_noop"
CONFLICT_SKIPPED = "conflict_skipped"
CONFLICT = "conflict"
FOREIGN_KEY = "foreign_key"

# APPLIED outcomes modify a row, HANDLED outcomes are recorded in the ledger, and FAILED outcomes are dead-lettered.
APPLIED = (INSERTED, UPDATED, DELETED)
HANDLED = (*APPLIED, DELETE_NOOP, CONFLICT_SKIPPED)
FAILED = (MALFORMED, INVALID, CONFLICT, FOREIGN_KEY)
