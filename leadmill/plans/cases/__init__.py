"""Property case jobs: event histories and stage durations."""
