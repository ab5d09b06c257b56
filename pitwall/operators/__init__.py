"""Generic DataFrame operators: conform, dedupe, upsert, row mutation, ranking, history."""
