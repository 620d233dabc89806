"""Model years, growth rates and trends."""
