"""Survival analysis of spells: rows with a `duration` and an `event` code, where 0 means censored."""
