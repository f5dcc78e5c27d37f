"""Column expressions shared by the jobs: seeded hashes, text fields, vectors."""
