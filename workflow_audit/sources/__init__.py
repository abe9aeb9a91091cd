"""Readers and writers for landed feeds, stored audit tables, JSON directories, checkout trees and Markdown."""
