"""Models trained on reviews that complement or replace the fixed graph score."""
