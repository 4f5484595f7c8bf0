"""Individual report steps that can be run in isolation to trace how a figure is derived."""
