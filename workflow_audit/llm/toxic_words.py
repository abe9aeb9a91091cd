"""Seed lexicon used by the clause grammar before training on labeled data."""

from __future__ import annotations

from workflow_audit.llm.clause_grammar import Symbol

# English words grouped by their role in an abusive clause. Insults in other languages are learned from labeled data.
_WORDS_BY_SYMBOL = {
    Symbol.INSULT: """
        asshole bastard bitch coward cretin dimwit dumb dumbass fool fools freak idiot idiots imbecile jerk liar
        loser losers moron morons scum scumbag stupid ugly""",
    Symbol.INTENSIFIER: "absolute bloody complete damn fucking really so such total totally utter utterly very",
    Symbol.HARM: "beat burn choke destroy hang hurt kill murder punch rape shoot stab strangle torture",
    Symbol.PERISH: "die perish rot",
    Symbol.INTENT: "deserve deserves going gonna hope i'll must shall should wanna want we'll will you'll",
    Symbol.TARGET: "u ur ya you you're your yours yourself yourselves",
    Symbol.OTHER: "everybody everyone her him his their them",
    Symbol.QUANTIFIER: "all both each every of one",
    Symbol.SPEAKER: "i i'd i'm i've we we're we've",
    Symbol.NEGATOR: """
        ain't aren't can't cannot didn't doesn't don't hardly isn't neither never no nobody nor not shouldn't wasn't
        weren't won't wouldn't""",
    Symbol.REPORT: "alleged called claimed claims posted quoted replied reported said says shouted told wrote yelled",
    Symbol.PAUSE: "but yet",
}

SEED_WORDS = {
    word: symbol for symbol, words in _WORDS_BY_SYMBOL.items() for word in words.split()
}
