"""Parse job specs and execute them as DataFrame plans."""
