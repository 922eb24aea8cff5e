"""Graph analytics on the user-repository networks formed by stars and pull requests."""
