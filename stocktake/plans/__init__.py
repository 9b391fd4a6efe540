"""Migration plans: one inspectable row per action before anything runs."""
