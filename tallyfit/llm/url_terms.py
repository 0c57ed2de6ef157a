"""Weighted URL keywords that indicate gambling, adult, drug, fraud and tracking sites.

A URL is rejected when the weights of its distinct terms sum to at least ``REJECT_WEIGHT``. That
takes one high-risk term, a medium-risk term plus any other term, or three low-risk terms.
"""

REJECT_WEIGHT = 3

_HIGH_RISK_TERMS = """
    porn porno pornography xxx hentai camgirl camgirls sexcam sexcams livesex sextape gangbang
    onlinecasino freespins sportsbetting betting-tips no-deposit-bonus
    buy-viagra buy-cialis no-prescription
    warez keygen serial-crack carding cvv-shop fake-id buy-followers buy-backlinks
"""
_MEDIUM_RISK_TERMS = """
    casino casinos poker roulette blackjack baccarat jackpot slots bet bets betting bookmaker
    gambling lottery sportsbook
    sex sexy nude nudes naked erotic escort escorts fetish hookup milf nsfw
    pills viagra cialis levitra tramadol xanax steroids
    payday forex replica counterfeit crack cracked torrent torrents nulled
    ads adserver adclick popunder clickbait malware
"""
_LOW_RISK_TERMS = """
    free cheap win wins winner bonus cash prize prizes lucky odds spins
    adult hot girls babes cams dating singles
    pharmacy meds discount buy
    loan loans instant profit rich giveaway download unlimited
    track tracker tracking click clicks banner affiliate promo
"""

TERM_WEIGHTS = (
    dict.fromkeys(_LOW_RISK_TERMS.split(), 1)
    | dict.fromkeys(_MEDIUM_RISK_TERMS.split(), 2)
    | dict.fromkeys(_HIGH_RISK_TERMS.split(), REJECT_WEIGHT)
)
