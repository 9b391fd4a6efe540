"""Column expressions shared by the jobs: names, routes, paths and storage roots."""
