"""The layered request views and the weekly summary."""
