"""Tests for the airshed package."""
